"""wattcast: PySpark jobs that prepare, check and forecast yearly energy panels.

The library reads raw yearly electricity extracts (renewable production, total
generation, urban and rural population), keeps the current version of every
area-year, merges them into a wide modelling panel, derives features, fits a
pooled linear regression and fits ARIMA(1,1,1) to every (area, energy measure)
series to publish five-year forecasts with 95% intervals.

Every step is a function from DataFrame to DataFrame; the jobs in
``wattcast.plans`` compose them and write the results.
"""

__version__ = "0.1.0"
