-- The first stored row of each model, run and horizon.
SELECT backtest_id, model, init_time, horizon_mins,
       if(isnan(pred), NULL, pred) AS pred,
       if(isnan(p10), NULL, p10) AS p10,
       if(isnan(p90), NULL, p90) AS p90
FROM model_forecasts
QUALIFY row_number() OVER (PARTITION BY backtest_id, model, init_time, horizon_mins
                           ORDER BY run_id) = 1
