-- uses: wide_cells, national
WITH stacked AS (
    SELECT backtest_id, model, init_time, horizon_mins, quantile_name,
           arg_min(cell_value, (line_no, column_no)) AS mw
    FROM wide_cells WHERE quantile_name IS NOT NULL AND cell_value IS NOT NULL
    GROUP BY ALL
), base AS (SELECT * FROM stacked WHERE model = 'day_ahead'),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no
    FROM (SELECT DISTINCT backtest_id, init_time FROM base)
    WHERE init_time >= '2019-01-01' AND init_time < '2024-01-01'
), mixed AS (
    SELECT backtest_id, run_no, horizon_mins, quantile_name,
           CASE WHEN i.mw IS NULL THEN d.mw WHEN w IS NULL THEN i.mw
                ELSE i.mw * w + d.mw * (1 - w) END AS mw
    FROM base d
    FULL JOIN (SELECT * FROM stacked WHERE model = 'intraday') i
         USING (backtest_id, init_time, horizon_mins, quantile_name)
    JOIN runs USING (backtest_id, init_time)
    LEFT JOIN (SELECT DISTINCT backtest_id, horizon_mins, quantile_name,
                      (510 - horizon_mins) / 120 AS w
               FROM base WHERE horizon_mins IN (420, 450, 480) AND mw IS NOT NULL)
         USING (backtest_id, horizon_mins, quantile_name)
), candidates AS (
    SELECT *, 2 AS choice FROM mixed
    UNION ALL
    SELECT backtest_id, run_no + 1, 0, quantile_name, mw, 1 FROM mixed WHERE horizon_mins = 30
)
SELECT backtest_id, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc, capacity_mwp,
       arg_min(mw, choice) FILTER (quantile_name = 'p10') AS generation_mw_p10,
       arg_min(mw, choice) FILTER (quantile_name = 'p90') AS generation_mw_p90,
       arg_min(mw, choice) FILTER (quantile_name = 'pred') AS generation_mw
FROM candidates JOIN runs USING (backtest_id, run_no) JOIN national ON datetime_gmt = init_time
WHERE mw IS NOT NULL AND capacity_mwp IS NOT NULL GROUP BY ALL
