-- uses: shards_in_mw
WITH base AS (
    SELECT backtest_id, init_time, horizon_mins,
           unnest(['pred', 'p10', 'p90']) AS quantile_name, unnest([pred, p10, p90]) AS mw
    FROM shards_in_mw
), intraday AS (
    SELECT * FROM (
        SELECT DISTINCT run_id, model, backtest_id, init_time, horizon_mins,
               unnest(['pred', 'p10', 'p90']) AS quantile_name, unnest([pred, p10, p90]) AS mw
        FROM model_forecasts WHERE model IN ('intraday', 'intraday_nosat'))
    WHERE NOT isnan(mw)
    QUALIFY rank() OVER (PARTITION BY backtest_id, init_time ORDER BY model, run_id) = 1
), runs AS (
    SELECT *, init_time >= '2018-01-01 03:00:00' AS blended,
           row_number() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM (SELECT DISTINCT backtest_id, init_time FROM base) WHERE init_time <= '2022-08-08 08:00:00'
), mixed AS (
    SELECT backtest_id, run_no, horizon_mins, quantile_name,
           CASE WHEN NOT blended OR i.mw IS NULL THEN b.mw WHEN w IS NULL THEN i.mw
                ELSE i.mw * w + b.mw * (1 - w) END AS mw, blended
    FROM base b FULL JOIN intraday i USING (backtest_id, init_time, horizon_mins, quantile_name)
    JOIN runs USING (backtest_id, init_time)
    LEFT JOIN (SELECT DISTINCT backtest_id, horizon_mins, (510 - horizon_mins) / 120 AS w FROM base
               WHERE horizon_mins IN (420, 450, 480)) USING (backtest_id, horizon_mins)
), candidates AS (
    SELECT * EXCLUDE (blended), 2 AS choice FROM mixed
    UNION ALL
    SELECT backtest_id, run_no + 1, 0, quantile_name, mw, 1
    FROM mixed WHERE blended AND horizon_mins = 30
)
SELECT backtest_id, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc,
       arg_min(mw, choice) FILTER (quantile_name = 'p10') AS generation_mw_p10,
       arg_min(mw, choice) FILTER (quantile_name = 'p90') AS generation_mw_p90,
       arg_min(mw, choice) FILTER (quantile_name = 'pred') AS generation_mw, blended
FROM candidates JOIN runs USING (backtest_id, run_no)
WHERE mw IS NOT NULL GROUP BY ALL
