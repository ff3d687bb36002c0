-- uses: cell_values, regional
WITH usable AS (
    SELECT c.*, capacity_mwp
    FROM cell_values c JOIN regional r ON r.gsp_id = c.gsp_id AND datetime_gmt = init_time
    WHERE quantile_name = 'pred' AND capacity_mwp > 0
), regions AS (
    SELECT backtest_id, model, init_time, target, sum(mw) AS total, sum(capacity_mwp) AS capacity
    FROM usable WHERE gsp_id <> 0 GROUP BY ALL
), cases AS (
    SELECT backtest_id, model, horizon_mins, capacity / u.capacity_mwp AS coverage,
           mw - generation_mw AS national_error, total / coverage - generation_mw AS summed_error
    FROM usable u JOIN regions USING (backtest_id, model, init_time, target)
    JOIN regional r ON r.gsp_id = 0 AND datetime_gmt = target
    WHERE u.gsp_id = 0 AND generation_mw IS NOT NULL
)
SELECT backtest_id, model, horizon_mins, count(*) AS n, avg(coverage) AS mean_coverage,
       avg(abs(national_error)) AS national_mae, avg(national_error) AS national_mbe,
       avg(abs(summed_error)) AS summed_mae, avg(summed_error) AS summed_mbe
FROM cases GROUP BY ALL
