-- uses: delivered
SELECT *, lead(init_time) OVER (PARTITION BY backtest_id, model ORDER BY init_time)
           AS next_init_time,
       date_diff('minute', init_time, next_init_time) AS gap_mins
FROM (SELECT DISTINCT backtest_id, model, created AS init_time FROM delivered
      WHERE created IS NOT NULL)
QUALIFY gap_mins IS DISTINCT FROM 30
