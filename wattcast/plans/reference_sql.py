"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views
under their table names. The test suite runs them in DuckDB and compares the
rows with the Spark jobs, so the two are independent statements of the same
result. The SQL follows the same parsing rules as ``wattcast.functions``.
"""

from __future__ import annotations

from wattcast.columns import ENERGY_MEASURES, PANEL_MEASURES, PANEL_SOURCE_COLUMNS

_TRIM = "' ' || chr(9) || chr(10) || chr(13)"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _t(c: str) -> str:
    return f"trim({c}, {_TRIM})"


def _num(c: str) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') OR {t} IN ('NaN', 'Infinity', '+Infinity', '-Infinity') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _fin(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _year(c: str) -> str:
    t = _t(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


_ENTITY, _YEARTXT, *_MEASURE_TEXT = PANEL_SOURCE_COLUMNS
_MEASURES = ", ".join(PANEL_MEASURES)

CAST_PANEL_MEASURES_SQL = (
    f"SELECT entity AS Entity, {_year('year')} AS Year, "
    + ", ".join(f"{_num(src)} AS {dst}" for src, dst in zip(_MEASURE_TEXT, PANEL_MEASURES))
    + " FROM energy_panel"
)

CLEAN_ENERGY_PANEL_SQL = f"""
WITH t AS (
  SELECT Entity, Year, {", ".join(f"{_fin(m)} AS {m}" for m in PANEL_MEASURES)}
  FROM ({CAST_PANEL_MEASURES_SQL}) WHERE Entity IS NOT NULL AND Year IS NOT NULL),
d AS (SELECT DISTINCT * FROM t),
k AS (SELECT Entity, Year FROM d GROUP BY Entity, Year HAVING count(*) = 1)
SELECT d.Entity, d.Year, {", ".join(f"d.{m}" for m in PANEL_MEASURES)} FROM d JOIN k USING (Entity, Year)
"""

LONG_ENERGY_PANEL_SQL = "\nUNION ALL\n".join(
    f"SELECT Entity, Year, Urbanization, '{m}' AS EnergyType, {m} AS Value FROM ({CLEAN_ENERGY_PANEL_SQL})"
    for m in ENERGY_MEASURES
)

SERIES_LENGTHS_SQL = f"""
SELECT Entity, EnergyType, count(*) AS count, count(Value) AS n_values, min(Year) AS first_year, max(Year) AS last_year
FROM ({LONG_ENERGY_PANEL_SQL}) GROUP BY Entity, EnergyType
"""

ELIGIBLE_SERIES_SQL = f"""
WITH l AS ({LONG_ENERGY_PANEL_SQL}),
c AS (SELECT Entity, EnergyType, count(*) AS count FROM l GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT l.Entity, l.EnergyType, c.count, l.Year, l.Urbanization, l.Value FROM l JOIN c USING (Entity, EnergyType)
"""

_PROD = ["electricity_from_wind_twh", "electricity_from_hydro_twh", "electricity_from_solar_twh", "other_renewables_twh"]


def _current(table: str, measures: list[str], code: bool = True) -> str:
    cols = ", ".join(f"{_fin(_num(m))} AS {m}" for m in measures)
    keep = ", ".join(measures)
    return f"""
SELECT entity, {"code, " if code else ""}Year, {keep}, loaded_at FROM (
  SELECT entity, code, {_year('year')} AS Year, {cols}, loaded_at,
    row_number() OVER (PARTITION BY entity, {_year('year')} ORDER BY loaded_at DESC, year ASC) AS rn
  FROM {table} WHERE {_year('year')} IS NOT NULL) WHERE rn = 1
"""


LATEST_PRODUCTION_VERSIONS_SQL = _current("renewable_production", _PROD)
_GEN = _current("electricity_generation", ["electricity_generation_twh"])
_POP = _current("urban_rural_population", ["urban_population", "rural_population"])

BUILD_ENERGY_PANEL_SQL = f"""
SELECT p.entity AS Entity, p.Year,
  p.electricity_from_wind_twh AS Electricity_from_wind_TWh,
  p.electricity_from_hydro_twh AS Electricity_from_hydro_TWh,
  p.electricity_from_solar_twh AS Electricity_from_solar_TWh,
  p.other_renewables_twh AS Other_renewables_including_bioenergy_TWh,
  g.electricity_generation_twh AS Electricity_generation_TWh,
  p.electricity_from_wind_twh + p.electricity_from_hydro_twh + p.electricity_from_solar_twh + p.other_renewables_twh
    AS Total_Renewable_Electricity_TWh,
  g.electricity_generation_twh - (p.electricity_from_wind_twh + p.electricity_from_hydro_twh
    + p.electricity_from_solar_twh + p.other_renewables_twh) AS Electricity_from_Non_Renewables_TWh,
  100 * u.urban_population / NULLIF(u.urban_population + u.rural_population, 0) AS Urbanization
FROM ({LATEST_PRODUCTION_VERSIONS_SQL}) p
JOIN ({_GEN}) g ON p.entity = g.entity AND p.Year = g.Year
JOIN ({_POP}) u ON p.entity = u.entity AND p.Year = u.Year
"""

ENERGY_FEATURE_TABLE_SQL = f"""
SELECT {", ".join(["Entity", "Year"] + PANEL_MEASURES)},
  coalesce(lag(Total_Renewable_Electricity_TWh) OVER w, 0) AS prev_year_renewables,
  CAST(row_number() OVER w AS INTEGER) AS time_index,
  Urbanization - lag(Urbanization) OVER w AS urbanization_growth,
  Total_Renewable_Electricity_TWh / NULLIF(Electricity_generation_TWh, 0) AS renewables_ratio
FROM ({CLEAN_ENERGY_PANEL_SQL}) WINDOW w AS (PARTITION BY Entity ORDER BY Year)
"""

REGRESSION_TRAINING_FRAME_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(["Entity", "Year"] + PANEL_MEASURES)}, prev_year_renewables, time_index,
    lag(Total_Renewable_Electricity_TWh, 1) OVER w AS lag1, lag(Total_Renewable_Electricity_TWh, 2) OVER w AS lag2
  FROM ({ENERGY_FEATURE_TABLE_SQL}) WINDOW w AS (PARTITION BY Entity ORDER BY Year))
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["Entity", "Year"] + PANEL_MEASURES + ["prev_year_renewables", "time_index", "lag1", "lag2"])}
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT Entity, Year,
  CASE WHEN ('0x' || substr(md5('42|' || Entity || '|' || CAST(Year AS VARCHAR)), 1, 8))::BIGINT % 100 < 80
       THEN 'train' ELSE 'test' END AS split
FROM ({REGRESSION_TRAINING_FRAME_SQL})
"""

_X = ["lag1", "lag2", "Urbanization"]


def _det(m):
    return (f"({m[0][0]}*({m[1][1]}*{m[2][2]}-{m[1][2]}*{m[2][1]})"
            f"-{m[0][1]}*({m[1][0]}*{m[2][2]}-{m[1][2]}*{m[2][0]})"
            f"+{m[0][2]}*({m[1][0]}*{m[2][1]}-{m[1][1]}*{m[2][0]}))")


_C = [[f"c{min(i, j)}{max(i, j)}" for j in range(3)] for i in range(3)]
_CY = [f"cy{i}" for i in range(3)]
_COEF = [_det([[(_CY[i] if j == k else _C[i][j]) for j in range(3)] for i in range(3)]) + " / " + _det(_C) for k in range(3)]

REGRESSION_COEFFICIENTS_SQL = f"""
WITH tr AS (
  SELECT f.* FROM ({REGRESSION_TRAINING_FRAME_SQL}) f JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (Entity, Year)
  WHERE s.split = 'train'),
m AS (
  SELECT count(*) AS n, avg(Total_Renewable_Electricity_TWh) AS my,
    {", ".join(f"avg({x}) AS m{i}" for i, x in enumerate(_X))},
    {", ".join(f"covar_pop({_X[i]}, {_X[j]}) AS c{i}{j}" for i in range(3) for j in range(3) if j >= i)},
    {", ".join(f"covar_pop({x}, Total_Renewable_Electricity_TWh) AS cy{i}" for i, x in enumerate(_X))}
  FROM tr),
b AS (SELECT n, my, m0, m1, m2, {_COEF[0]} AS b0, {_COEF[1]} AS b1, {_COEF[2]} AS b2 FROM m)
SELECT n AS n_train, my - b0*m0 - b1*m1 - b2*m2 AS intercept, b0 AS coef_lag1, b1 AS coef_lag2,
  b2 AS coef_urbanization FROM b
"""

NULL_COUNTS_SQL = """
SELECT count_if(entity IS NULL) AS entity, count_if(year IS NULL) AS year,
  count_if(electricity_generation_twh IS NULL) AS electricity_generation_twh,
  count_if(loaded_at IS NULL) AS loaded_at
FROM electricity_generation
"""

COMPONENT_CONSISTENCY_SQL = f"""
WITH c AS ({CLEAN_ENERGY_PANEL_SQL}),
x AS (
  SELECT Entity, Year, 'renewables_sum' AS "check", Total_Renewable_Electricity_TWh AS reported,
    Electricity_from_wind_TWh + Electricity_from_hydro_TWh + Electricity_from_solar_TWh
      + Other_renewables_including_bioenergy_TWh AS expected FROM c
  UNION ALL
  SELECT Entity, Year, 'non_renewables', Electricity_from_Non_Renewables_TWh,
    Electricity_generation_TWh - Total_Renewable_Electricity_TWh FROM c)
SELECT Entity, Year, "check", reported, expected, reported - expected AS difference FROM x
WHERE reported IS NOT NULL AND expected IS NOT NULL AND round(abs(reported - expected), 6) > 0.002
"""

MISSING_YEARS_SQL = f"""
WITH c AS ({LATEST_PRODUCTION_VERSIONS_SQL}),
s AS (SELECT entity, min(Year) AS lo, max(Year) AS hi FROM c GROUP BY entity),
g AS (SELECT entity, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS missing_year FROM s WHERE hi - lo > 1)
SELECT g.entity, g.missing_year FROM g ANTI JOIN c ON g.entity = c.entity AND g.missing_year = c.Year
"""

RENEWABLE_TREND_BY_YEAR_SQL = f"""
SELECT Year, sum(electricity_from_wind_twh) AS wind_twh, sum(electricity_from_hydro_twh) AS hydro_twh,
  sum(electricity_from_solar_twh) AS solar_twh, sum(other_renewables_twh) AS other_twh,
  coalesce(sum(electricity_from_wind_twh), 0) + coalesce(sum(electricity_from_hydro_twh), 0)
    + coalesce(sum(electricity_from_solar_twh), 0) + coalesce(sum(other_renewables_twh), 0) AS total_twh,
  count(DISTINCT entity) AS n_areas
FROM ({LATEST_PRODUCTION_VERSIONS_SQL}) WHERE code IS NOT NULL GROUP BY Year
"""

_JOINED = f"""
SELECT p.*, g.electricity_generation_twh FROM ({LATEST_PRODUCTION_VERSIONS_SQL}) p
JOIN ({_GEN}) g ON p.entity = g.entity AND p.Year = g.Year
WHERE g.electricity_generation_twh IS NOT NULL AND p.electricity_from_wind_twh IS NOT NULL
  AND p.electricity_from_hydro_twh IS NOT NULL AND p.electricity_from_solar_twh IS NOT NULL
  AND p.other_renewables_twh IS NOT NULL
"""


def _adoption(attr: str, label: str) -> str:
    grp = f"coalesce(c.{attr}, 'Unknown')" if attr == "income_group" else f"c.{attr}"
    return f"""
SELECT {grp} AS {label}, j.Year,
  sum(electricity_from_wind_twh + electricity_from_hydro_twh + electricity_from_solar_twh + other_renewables_twh)
    AS renewables_twh,
  sum(electricity_generation_twh) AS generation_twh,
  sum(electricity_from_wind_twh + electricity_from_hydro_twh + electricity_from_solar_twh + other_renewables_twh)
    / NULLIF(sum(electricity_generation_twh), 0) AS renewable_share,
  count(DISTINCT j.entity) AS n_areas
FROM ({_JOINED}) j JOIN countries c ON j.code = c.code GROUP BY 1, 2
"""


REGIONAL_DISPARITY_SQL = _adoption("region", "region")
INCOME_GROUP_DISPARITY_SQL = _adoption("income_group", "income_group")

ENERGY_MIX_BY_YEAR_SQL = f"""
WITH j AS ({_JOINED} AND p.code IS NOT NULL),
s AS (SELECT Year, sum(electricity_from_wind_twh) AS wind, sum(electricity_from_hydro_twh) AS hydro,
  sum(electricity_from_solar_twh) AS solar, sum(other_renewables_twh) AS other,
  sum(electricity_generation_twh - electricity_from_wind_twh - electricity_from_hydro_twh
      - electricity_from_solar_twh - other_renewables_twh) AS non_renewable,
  sum(electricity_generation_twh) AS gen FROM j GROUP BY Year)
SELECT Year, 'wind' AS source, wind AS twh, wind / NULLIF(gen, 0) AS share FROM s
UNION ALL SELECT Year, 'hydro', hydro, hydro / NULLIF(gen, 0) FROM s
UNION ALL SELECT Year, 'solar', solar, solar / NULLIF(gen, 0) FROM s
UNION ALL SELECT Year, 'other', other, other / NULLIF(gen, 0) FROM s
UNION ALL SELECT Year, 'non_renewable', non_renewable, non_renewable / NULLIF(gen, 0) FROM s
"""

PANEL_COMPLETENESS_SQL = f"""
SELECT Entity, count(*) AS n_years, min(Year) AS first_year, max(Year) AS last_year,
  max(Year) - min(Year) + 1 - count(*) AS gap_years,
  sum({" + ".join(f"CAST({m} IS NULL AS BIGINT)" for m in PANEL_MEASURES)}) AS null_values,
  CAST(CASE WHEN count(*) >= 5 THEN {" + ".join(f"CAST(count({m}) >= 3 AS INTEGER)" for m in ENERGY_MEASURES)}
    ELSE 0 END AS INTEGER) AS forecastable_series
FROM ({CLEAN_ENERGY_PANEL_SQL}) GROUP BY Entity
"""

NAIVE_FORECAST_BASELINE_SQL = f"""
WITH e AS ({ELIGIBLE_SERIES_SQL}),
ok AS (SELECT Entity, EnergyType FROM e GROUP BY 1, 2 HAVING count(Value) = count(*) AND count(*) >= 3),
d AS (SELECT e.Entity, e.EnergyType, e.Year, e.Value,
        e.Value - lag(e.Value) OVER (PARTITION BY e.Entity, e.EnergyType ORDER BY e.Year) AS w
      FROM e JOIN ok USING (Entity, EnergyType)),
s AS (SELECT Entity, EnergyType, max(Year) AS last_year, arg_max(Value, Year) AS y, avg(w * w) AS sigma2
      FROM d GROUP BY 1, 2),
h AS (SELECT unnest(range(1, 6)) AS h)
SELECT Entity, EnergyType, CAST(last_year + h AS INTEGER) AS Year, y AS Forecast,
  y - 1.959963984540054 * sqrt(h * sigma2) AS Lower_CI, y + 1.959963984540054 * sqrt(h * sigma2) AS Upper_CI
FROM s, h
"""


def _typed_with_text(table: str, measures: list[str]) -> str:
    cols = ", ".join(f"{_fin(_num(m))} AS {m}" for m in measures)
    return f"SELECT entity, code, year AS year_text, {_year('year')} AS Year, {cols}, loaded_at FROM {table}"


DUPLICATE_ENTITY_YEARS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, entity, parsed_year AS Year, count(*) AS n_rows, count(DISTINCT r) AS n_versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, {_year('year')} AS parsed_year, row({", ".join(["entity", "code", "year"] + ms + ["loaded_at"])}) AS r
      FROM {t})
WHERE parsed_year IS NOT NULL GROUP BY entity, parsed_year HAVING count(*) > 1"""
    for t, ms in [("renewable_production", _PROD), ("electricity_generation", ["electricity_generation_twh"]),
                  ("urban_rural_population", ["urban_population", "rural_population"])]
)

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_year('year')} AS Year, count(*) AS late_rows, count(DISTINCT entity) AS areas,
  min(loaded_at) AS first_late_at, max(loaded_at) AS last_late_at
FROM {t} WHERE loaded_at > (SELECT min(loaded_at) FROM {t}) + INTERVAL 14 DAY GROUP BY 2"""
    for t in ["renewable_production", "electricity_generation", "urban_rural_population"]
)

REVISION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM renewable_production),
t AS (SELECT entity, {_year('year')} AS Year, year AS year_text, loaded_at,
        {", ".join(f"{_fin(_num(m))} AS {m}" for m in _PROD)} FROM d WHERE {_year('year')} IS NOT NULL),
p AS (SELECT *, {", ".join(f"lag({m}) OVER w AS old_{m}" for m in _PROD)}, lag(loaded_at) OVER w AS old_loaded_at,
        row_number() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY entity, Year ORDER BY loaded_at, year_text))
{" UNION ALL ".join(f"SELECT entity, Year, '{m}' AS measure, old_{m} AS old_value, {m} AS new_value, old_loaded_at, loaded_at AS new_loaded_at FROM p WHERE rn > 1 AND old_{m} IS DISTINCT FROM {m}" for m in _PROD)}
"""

SERIES_GROWTH_CAGR_SQL = f"""
SELECT Entity, EnergyType, min(Year) AS first_year, arg_min(Value, Year) AS first_value, max(Year) AS last_year,
  arg_max(Value, Year) AS last_value,
  pow(arg_max(Value, Year) / arg_min(Value, Year), 1.0 / (max(Year) - min(Year))) - 1 AS cagr
FROM ({LONG_ENERGY_PANEL_SQL}) WHERE Value > 0 GROUP BY Entity, EnergyType HAVING max(Year) > min(Year)
"""

GROWTH_OUTLIERS_SQL = f"""
WITH c AS (SELECT Entity, EnergyType, Year,
    Value - lag(Value) OVER (PARTITION BY Entity, EnergyType ORDER BY Year) AS change FROM ({LONG_ENERGY_PANEL_SQL})),
s AS (SELECT *, count(*) OVER g AS n, avg(change) OVER g AS mu, stddev_pop(change) OVER g AS sd
      FROM c WHERE change IS NOT NULL WINDOW g AS (PARTITION BY Entity, EnergyType))
SELECT Entity, EnergyType, Year, change, (change - mu) / sd AS z FROM s
WHERE n >= 5 AND sd <> 0 AND abs((change - mu) / sd) > 3
"""

TOP_GROWTH_AREAS_SQL = f"""
WITH c AS ({LATEST_PRODUCTION_VERSIONS_SQL}),
a AS (SELECT entity, min(code) AS code,
  {", ".join(f"max(CASE WHEN Year = 2014 THEN {c} END) AS {s}_from, max(CASE WHEN Year = 2024 THEN {c} END) AS {s}_to" for s, c in [("wind", _PROD[0]), ("hydro", _PROD[1]), ("solar", _PROD[2]), ("other", _PROD[3])])}
  FROM c WHERE code IS NOT NULL AND Year IN (2014, 2024) GROUP BY entity),
l AS ({" UNION ALL ".join(f"SELECT '{s}' AS source, entity, code, {s}_from AS from_twh, {s}_to AS to_twh FROM a" for s in ["wind", "hydro", "solar", "other"])}),
r AS (SELECT *, to_twh - from_twh AS increase_twh,
  CAST(row_number() OVER (PARTITION BY source ORDER BY to_twh - from_twh DESC, entity) AS INTEGER) AS rank
  FROM l WHERE from_twh IS NOT NULL AND to_twh IS NOT NULL)
SELECT source, rank, entity, code, from_twh, to_twh, increase_twh FROM r WHERE rank <= 10
"""

URBANIZATION_RENEWABLES_CORRELATION_SQL = f"""
SELECT Year, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_samp(Urbanization) > 0 AND var_samp(renewables_ratio) > 0
       THEN corr(Urbanization, renewables_ratio) END AS pearson
FROM ({ENERGY_FEATURE_TABLE_SQL}) WHERE Urbanization IS NOT NULL AND renewables_ratio IS NOT NULL GROUP BY Year
"""

COUNTRY_ROLLUP_SQL = f"""
WITH s AS (
  SELECT code, Year, entity, electricity_from_wind_twh AS wind, electricity_from_hydro_twh AS hydro,
    electricity_from_solar_twh AS solar, other_renewables_twh AS other, NULL::DOUBLE AS gen,
    NULL::DOUBLE AS urban, NULL::DOUBLE AS rural FROM ({LATEST_PRODUCTION_VERSIONS_SQL})
  UNION ALL
  SELECT code, Year, entity, NULL, NULL, NULL, NULL, electricity_generation_twh, NULL, NULL FROM ({_GEN})
  UNION ALL
  SELECT code, Year, entity, NULL, NULL, NULL, NULL, NULL,
    CASE WHEN urban_population IS NOT NULL AND rural_population IS NOT NULL THEN urban_population END,
    CASE WHEN urban_population IS NOT NULL AND rural_population IS NOT NULL THEN rural_population END
  FROM ({_POP}))
SELECT code, Year, sum(wind) AS wind_twh, sum(hydro) AS hydro_twh, sum(solar) AS solar_twh, sum(other) AS other_twh,
  sum(gen) AS generation_twh, sum(urban) AS urban_population, sum(rural) AS rural_population,
  100 * sum(urban) / NULLIF(sum(urban) + sum(rural), 0) AS urbanization, count(DISTINCT entity) AS n_areas
FROM s WHERE code IS NOT NULL GROUP BY code, Year
"""

# Query name -> reference SQL, for the queries stated above.
REFERENCE_SQL = {
    "renewable_trend_by_year": RENEWABLE_TREND_BY_YEAR_SQL,
    "regional_disparity": REGIONAL_DISPARITY_SQL,
    "income_group_disparity": INCOME_GROUP_DISPARITY_SQL,
    "energy_mix_by_year": ENERGY_MIX_BY_YEAR_SQL,
    "naive_forecast_baseline": NAIVE_FORECAST_BASELINE_SQL,
    "top_growth_areas": TOP_GROWTH_AREAS_SQL,
    "country_rollup": COUNTRY_ROLLUP_SQL,
}
