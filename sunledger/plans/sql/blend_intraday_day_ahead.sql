-- uses: blend_values
WITH chosen AS (
    SELECT *, dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM blend_values
    WHERE model = 'day_ahead' AND init_time >= '2019-01-01' AND init_time < '2024-01-01'
), candidates AS (
    SELECT backtest_id, run_no, horizon_mins, quantile_name, blended_mw, 2 AS choice FROM chosen
    UNION ALL
    SELECT backtest_id, run_no + 1, 0, quantile_name, blended_mw, 1
    FROM chosen WHERE horizon_mins = 30
)
SELECT backtest_id, init_time, horizon_mins,
       arg_min(blended_mw, choice) FILTER (quantile_name = 'pred') AS pred,
       arg_min(blended_mw, choice) FILTER (quantile_name = 'p10') AS p10,
       arg_min(blended_mw, choice) FILTER (quantile_name = 'p90') AS p90
FROM candidates
JOIN (SELECT DISTINCT backtest_id, run_no, init_time FROM chosen) USING (backtest_id, run_no)
WHERE blended_mw IS NOT NULL GROUP BY ALL
