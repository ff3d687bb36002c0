-- uses: cell_values
-- Every region's blend of raw runs, with horizon 0 filled, before capacity is attached.
WITH base AS (SELECT * FROM cell_values WHERE model = 'day_ahead'),
runs AS (
    SELECT *, lag(init_time) OVER (PARTITION BY backtest_id, gsp_id ORDER BY init_time) AS earlier
    FROM (SELECT DISTINCT backtest_id, gsp_id, init_time FROM base)
    WHERE init_time >= '2019-01-01' AND init_time < '2024-01-01'
), weights AS (
    SELECT DISTINCT backtest_id, gsp_id, horizon_mins, quantile_name,
           (510 - horizon_mins) / 120 AS w
    FROM base WHERE horizon_mins IN (420, 450, 480)
), mixed AS (
    SELECT backtest_id, gsp_id, init_time, horizon_mins, quantile_name,
           CASE WHEN i.mw IS NULL THEN d.mw WHEN w IS NULL THEN i.mw
                ELSE i.mw * w + d.mw * (1 - w) END AS mw
    FROM base d
    FULL JOIN (SELECT * FROM cell_values WHERE model = 'intraday') i
         USING (backtest_id, gsp_id, init_time, horizon_mins, quantile_name)
    JOIN runs USING (backtest_id, gsp_id, init_time)
    LEFT JOIN weights USING (backtest_id, gsp_id, horizon_mins, quantile_name)
), candidates AS (
    SELECT *, 2 AS choice FROM mixed
    UNION ALL
    SELECT r.backtest_id, r.gsp_id, r.init_time, 0, quantile_name, mw, 1
    FROM runs r JOIN mixed m
      ON (m.backtest_id, m.gsp_id, m.init_time) = (r.backtest_id, r.gsp_id, r.earlier)
    WHERE horizon_mins = 30
)
SELECT backtest_id, gsp_id, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc,
       arg_min(mw, choice) FILTER (quantile_name = 'p10') AS generation_mw_p10,
       arg_min(mw, choice) FILTER (quantile_name = 'p90') AS generation_mw_p90,
       arg_min(mw, choice) FILTER (quantile_name = 'pred') AS generation_mw
FROM candidates WHERE mw IS NOT NULL GROUP BY ALL
