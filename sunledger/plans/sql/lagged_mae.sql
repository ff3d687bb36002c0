-- uses: hourly_in_mw
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM hourly_in_mw
)
SELECT r.backtest_id, horizon_hours, count(pred - r.actual_mw) AS n,
       avg(abs(pred - r.actual_mw)) AS mae
FROM (SELECT DISTINCT backtest_id, run_no, actual_mw,
             unnest([0, 1, 2, 4, 8, 12, 24, 36]) AS horizon_hours FROM numbered) r
LEFT JOIN numbered f ON f.backtest_id = r.backtest_id AND f.run_no = r.run_no - 2 * horizon_hours
                    AND horizon_mins = 60 * horizon_hours
GROUP BY ALL
