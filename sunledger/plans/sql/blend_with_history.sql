-- uses: blend_values
WITH chosen AS (
    SELECT *, init_time >= '2018-01-01 03:00:00' AS blended,
           dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM blend_values WHERE model = 'long_range' AND init_time <= '2022-08-08 08:00:00'
), candidates AS (
    SELECT backtest_id, run_no, horizon_mins, quantile_name,
           if(blended, blended_mw, base_mw) AS mw, 2 AS choice
    FROM chosen
    UNION ALL
    SELECT backtest_id, run_no + 1, 0, quantile_name, blended_mw, 1
    FROM chosen WHERE blended AND horizon_mins = 30
)
SELECT backtest_id, init_time, horizon_mins,
       arg_min(mw, choice) FILTER (quantile_name = 'pred') AS pred,
       arg_min(mw, choice) FILTER (quantile_name = 'p10') AS p10,
       arg_min(mw, choice) FILTER (quantile_name = 'p90') AS p90, blended
FROM candidates
JOIN (SELECT DISTINCT backtest_id, run_no, init_time, blended FROM chosen)
     USING (backtest_id, run_no)
WHERE mw IS NOT NULL GROUP BY ALL
