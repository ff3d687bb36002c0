-- uses: blend_values, national
WITH chosen AS (
    SELECT *, dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM blend_values WHERE model = 'day_ahead' AND quantile_name = 'pred'
), candidates AS (
    SELECT backtest_id, run_no, horizon_mins,
           unnest(['day_ahead', 'intraday', 'blended']) AS series,
           unnest([base_mw, intraday_mw, blended_mw]) AS mw, 2 AS choice
    FROM chosen
    UNION ALL
    SELECT backtest_id, run_no + 1, 0, 'blended', blended_mw, 1 FROM chosen WHERE horizon_mins = 30
), scored AS (
    SELECT backtest_id, series, run_no, horizon_mins, arg_min(mw - generation_mw, choice) AS error
    FROM candidates
    JOIN (SELECT DISTINCT backtest_id, run_no, init_time FROM chosen) USING (backtest_id, run_no)
    JOIN national ON datetime_gmt = init_time + to_minutes(horizon_mins)
    WHERE mw - generation_mw IS NOT NULL GROUP BY ALL
)
SELECT backtest_id, series, horizon_mins, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS mbe
FROM scored GROUP BY ALL
