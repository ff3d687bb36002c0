WITH variants AS (
    SELECT DISTINCT run_id, backtest_id, model, init_time, horizon_mins,
           if(isnan(pred), NULL, pred) AS pred,
           if(isnan(p10), NULL, p10) AS p10,
           if(isnan(p90), NULL, p90) AS p90
    FROM model_forecasts WHERE model IN ('intraday', 'intraday_nosat')
), runs AS (
    SELECT run_id, backtest_id, model, init_time,
           list((horizon_mins, pred, p10, p90) ORDER BY horizon_mins)
               FILTER (coalesce(pred, p10, p90) IS NOT NULL) AS contents
    FROM variants GROUP BY ALL
)
SELECT variants.* FROM variants
JOIN (SELECT * FROM runs
      QUALIFY run_id = min(run_id) OVER (PARTITION BY backtest_id, init_time, contents))
     USING (run_id, backtest_id, model, init_time)
