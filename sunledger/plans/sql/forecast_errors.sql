-- uses: errors
SELECT backtest_id, model, created AS forecasting_creation_datetime_utc, end_datetime_utc,
       horizon_mins / 60 AS horizon_hours, generation_mw AS generation_mw_forecast,
       observed AS generation_mw_actual, error AS error_mw, abs(error) AS absolute_error_mw
FROM errors
