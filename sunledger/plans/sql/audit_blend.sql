-- uses: blend_values
SELECT backtest_id, init_time, horizon_mins, quantile_name, intraday_mw, base_mw AS day_ahead_mw,
       blended_mw,
       CASE WHEN intraday_mw IS NULL THEN if(base_mw IS NULL, 'missing', 'day_ahead')
            WHEN w IS NOT NULL THEN if(base_mw IS NULL, 'lost', 'weighted')
            ELSE 'intraday' END AS origin
FROM blend_values WHERE model = 'day_ahead'
