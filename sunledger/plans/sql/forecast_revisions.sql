-- uses: cell_values
SELECT backtest_id, model, gsp_id, count(*) AS revisions, avg(abs(step)) AS mean_abs_change_mw,
       max(abs(step)) AS max_abs_change_mw,
       count(*) FILTER (sign(step) * sign(step_before) = -1) AS reversals
FROM (SELECT *, mw - lag(mw) OVER runs AS step,
             lag(mw) OVER runs - lag(mw, 2) OVER runs AS step_before
      FROM cell_values WHERE quantile_name = 'pred'
      WINDOW runs AS (PARTITION BY backtest_id, model, gsp_id, target ORDER BY init_time))
WHERE step IS NOT NULL GROUP BY ALL
