-- uses: blend_values
SELECT backtest_id, init_time, horizon_mins,
       max(blended_mw) FILTER (quantile_name = 'pred') AS pred,
       max(blended_mw) FILTER (quantile_name = 'p10') AS p10,
       max(blended_mw) FILTER (quantile_name = 'p90') AS p90, has_intraday
FROM blend_values
JOIN (SELECT backtest_id, init_time, horizon_mins, bool_or(model = 'intraday') AS has_intraday
      FROM forecasts GROUP BY ALL HAVING bool_or(model = 'day_ahead'))
     USING (backtest_id, init_time, horizon_mins)
WHERE model = 'day_ahead' GROUP BY ALL
