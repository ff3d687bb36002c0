"""DataFrame-to-DataFrame transformations.

Forecasts are in long format: one row per run (``init_time``) and ``horizon_mins``, with a column
per quantile. ``keys`` lists the columns that identify a series, such as the backtest, model or
region, so that one query plan handles any number of series.
"""
