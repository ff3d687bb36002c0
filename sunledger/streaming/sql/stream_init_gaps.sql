-- uses: cells
SELECT *, lead(init_time) OVER (PARTITION BY backtest_id, model ORDER BY init_time)
           AS next_init_time,
       date_diff('minute', init_time, next_init_time) AS gap_mins,
       (gap_mins - 1) // 30 AS missing_runs
FROM (SELECT DISTINCT backtest_id, model, init_time FROM cells)
QUALIFY gap_mins > 30
