"""Column names shared by the jobs.

The modelling panel uses the names of the energy data dictionary; the raw
extracts and the delivered panel use lower-case text columns.
"""

ENTITY = "Entity"
YEAR = "Year"
ENERGY_TYPE = "EnergyType"
VALUE = "Value"
URBANIZATION = "Urbanization"

# The seven energy measures that are forecast, in dictionary order.
ENERGY_MEASURES = [
    "Electricity_from_wind_TWh",
    "Electricity_from_hydro_TWh",
    "Electricity_from_solar_TWh",
    "Other_renewables_including_bioenergy_TWh",
    "Electricity_generation_TWh",
    "Total_Renewable_Electricity_TWh",
    "Electricity_from_Non_Renewables_TWh",
]
WIND, HYDRO, SOLAR, OTHER, GENERATION, TOTAL_RENEWABLES, NON_RENEWABLES = ENERGY_MEASURES

# The eight numeric panel columns: the seven measures plus urbanization.
PANEL_MEASURES = ENERGY_MEASURES + [URBANIZATION]
PANEL_COLUMNS = [ENTITY, YEAR] + PANEL_MEASURES

# Stored text columns of the delivered panel, in table order; they map one to
# one onto PANEL_COLUMNS.
PANEL_SOURCE_COLUMNS = [
    "entity",
    "year",
    "electricity_from_wind_twh",
    "electricity_from_hydro_twh",
    "electricity_from_solar_twh",
    "other_renewables_including_bioenergy_twh",
    "electricity_generation_twh",
    "total_renewable_electricity_twh",
    "electricity_from_non_renewables_twh",
    "urbanization",
]

# Raw extracts: key columns and measures per table.
EXTRACT_KEYS = ["entity", "code", "year"]
LOADED_AT = "loaded_at"
PRODUCTION = "renewable_production"
GENERATION_TABLE = "electricity_generation"
POPULATION = "urban_rural_population"
DRIVERS = "external_drivers"
EXTRACT_MEASURES = {
    PRODUCTION: [
        "electricity_from_wind_twh",
        "electricity_from_hydro_twh",
        "electricity_from_solar_twh",
        "other_renewables_twh",
    ],
    GENERATION_TABLE: ["electricity_generation_twh"],
    POPULATION: ["urban_population", "rural_population"],
    DRIVERS: ["mean_temperature_c", "gdp_per_capita_usd", "electricity_price_usd_mwh"],
}
# The extracts that the panel is built from.
EXTRACT_TABLES = [PRODUCTION, GENERATION_TABLE, POPULATION]

# Short source names used by the analytics, mapped to production columns.
SOURCES = {
    "wind": "electricity_from_wind_twh",
    "hydro": "electricity_from_hydro_twh",
    "solar": "electricity_from_solar_twh",
    "other": "other_renewables_twh",
}

# Two-sided 95% normal quantile used for forecast intervals.
Z95 = 1.959963984540054
