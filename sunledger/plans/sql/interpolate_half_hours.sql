-- uses: forecasts
WITH hourly AS (SELECT * EXCLUDE (model) FROM forecasts WHERE model = 'hourly')
SELECT *, false AS interpolated FROM hourly
UNION ALL
SELECT * FROM (
    SELECT backtest_id, init_time, a.horizon_mins + 30 AS horizon_mins,
           (a.pred + b.pred) / 2, (a.p10 + b.p10) / 2, (a.p90 + b.p90) / 2, true
    FROM hourly a JOIN hourly b USING (backtest_id, init_time)
    WHERE b.horizon_mins = a.horizon_mins + 60
) ANTI JOIN hourly USING (backtest_id, init_time, horizon_mins)
