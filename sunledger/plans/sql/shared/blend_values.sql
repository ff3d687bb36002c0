-- uses: forecasts
-- Intraday blended into each of the two base models, one row per quantile.
WITH stacked AS (
    SELECT backtest_id, model, init_time, horizon_mins,
           unnest(['pred', 'p10', 'p90']) AS quantile_name, unnest([pred, p10, p90]) AS mw
    FROM forecasts
), base AS (SELECT * FROM stacked WHERE model IN ('day_ahead', 'long_range')),
intraday AS (
    SELECT s.* REPLACE (r.model AS model)
    FROM stacked s
    JOIN (SELECT DISTINCT backtest_id, model, init_time FROM base) r USING (backtest_id, init_time)
    WHERE s.model = 'intraday'
), weights AS (
    SELECT DISTINCT backtest_id, model, horizon_mins, (510 - horizon_mins) / 120 AS w
    FROM base WHERE horizon_mins IN (420, 450, 480)
)
SELECT backtest_id, model, init_time, horizon_mins, quantile_name, w,
       i.mw AS intraday_mw, b.mw AS base_mw,
       CASE WHEN i.mw IS NULL THEN b.mw WHEN w IS NULL THEN i.mw
            ELSE i.mw * w + b.mw * (1 - w) END AS blended_mw
FROM base b
FULL JOIN intraday i USING (backtest_id, model, init_time, horizon_mins, quantile_name)
LEFT JOIN weights USING (backtest_id, model, horizon_mins)
