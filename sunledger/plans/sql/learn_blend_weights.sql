-- uses: forecasts, national
WITH cases AS (
    SELECT horizon_mins, i.pred AS i, d.pred AS d, generation_mw AS o
    FROM forecasts i JOIN forecasts d USING (backtest_id, init_time, horizon_mins)
    JOIN national ON datetime_gmt = init_time + to_minutes(horizon_mins)
    WHERE i.model = 'intraday' AND d.model = 'day_ahead'
      AND i.pred + d.pred + generation_mw IS NOT NULL
), weights AS (
    SELECT horizon_mins,
           if(bool_and(i = d), 1,
              least(1, greatest(0, sum((i - d) * (o - d)) / sum((i - d) ** 2)))) AS w,
           if(horizon_mins IN (420, 450, 480), (510 - horizon_mins) / 120, 1) AS fixed
    FROM cases GROUP BY horizon_mins
)
SELECT horizon_mins, count(*) AS n, w AS intraday_weight,
       sqrt(avg((w * i + (1 - w) * d - o) ** 2)) AS learned_rmse,
       sqrt(avg((fixed * i + (1 - fixed) * d - o) ** 2)) AS schedule_rmse
FROM cases JOIN weights USING (horizon_mins) GROUP BY horizon_mins, w
