-- uses: cell_values
SELECT backtest_id, model, gsp_id, init_time, horizon_mins,
       max(mw) FILTER (quantile_name = 'pred') AS pred,
       max(mw) FILTER (quantile_name = 'p10') AS p10,
       max(mw) FILTER (quantile_name = 'p90') AS p90
FROM cell_values GROUP BY ALL
