-- uses: blend_values
SELECT backtest_id, init_time, lag(init_time) OVER runs AS source_init_time,
       date_diff('minute', source_init_time, init_time) AS age_mins, lag(at_30) OVER runs AS pred
FROM (SELECT backtest_id, init_time, max(blended_mw) FILTER (horizon_mins = 30) AS at_30
      FROM blend_values
      WHERE model = 'day_ahead' AND quantile_name = 'pred'
        AND init_time >= '2019-01-01' AND init_time < '2024-01-01'
      GROUP BY ALL)
WINDOW runs AS (PARTITION BY backtest_id ORDER BY init_time)
QUALIFY age_mins <> 30 AND pred IS NOT NULL
