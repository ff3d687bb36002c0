-- uses: cell_values, delivered, national
WITH earlier AS (
    SELECT model AS earlier_model, created AS init_time, end_datetime_utc AS target,
           avg(generation_mw) AS earlier_mw
    FROM (SELECT * FROM delivered WHERE generation_mw IS NOT NULL
          QUALIFY backtest_id = min(backtest_id) OVER (PARTITION BY model, created, end_datetime_utc))
    GROUP BY ALL
)
SELECT backtest_id, model, earlier_model, horizon_mins, count(*) AS n,
       avg(abs(mw - generation_mw)) AS trial_mae,
       avg(abs(earlier_mw - generation_mw)) AS earlier_mae,
       avg(mw - generation_mw) AS trial_mbe, avg(earlier_mw - generation_mw) AS earlier_mbe
FROM cell_values c JOIN earlier USING (init_time, target) JOIN national ON datetime_gmt = target
WHERE c.gsp_id = 0 AND quantile_name = 'pred' AND generation_mw IS NOT NULL
GROUP BY ALL
