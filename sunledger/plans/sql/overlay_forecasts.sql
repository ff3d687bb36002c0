-- uses: blend_values
SELECT backtest_id, init_time, horizon_mins,
       max(coalesce(intraday_mw, base_mw)) FILTER (quantile_name = 'pred') AS pred,
       max(coalesce(intraday_mw, base_mw)) FILTER (quantile_name = 'p10') AS p10,
       max(coalesce(intraday_mw, base_mw)) FILTER (quantile_name = 'p90') AS p90
FROM blend_values WHERE model = 'day_ahead' GROUP BY ALL
