-- uses: delivered
SELECT backtest_id, model, batch_no, created AS forecasting_creation_datetime_utc,
       start_datetime_utc, end_datetime_utc, generation_mw, horizon_mins / 60 AS horizon_hours
FROM delivered WHERE horizon_mins IS NULL OR horizon_mins NOT BETWEEN 0 AND 2880
