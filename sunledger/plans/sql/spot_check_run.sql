-- uses: delivered
SELECT backtest_id, model, created AS init_time,
       rank() OVER (series ORDER BY start_datetime_utc NULLS LAST)::INT AS period_no,
       start_datetime_utc, end_datetime_utc, horizon_mins / 60 AS horizon_hours, generation_mw,
       rank() OVER (series ORDER BY start_datetime_utc DESC NULLS FIRST) <= 20 AS in_tail
FROM (SELECT * FROM delivered WHERE created IS NOT NULL
      QUALIFY dense_rank() OVER (PARTITION BY backtest_id, model ORDER BY created) = 11)
WINDOW series AS (PARTITION BY backtest_id, model)
