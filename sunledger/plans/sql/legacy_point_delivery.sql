-- uses: shards, forecasts, national
WITH complete AS (
    SELECT backtest_id, init_time, horizon_hours * 60 AS horizon_mins, pred
    FROM (SELECT * FROM shards WHERE year(init_time) = fold_year
          QUALIFY row_number() OVER (PARTITION BY backtest_id, init_time, horizon_hours
                                     ORDER BY file_name, line_no) = 1)
    JOIN (SELECT backtest_id, len(list_distinct(list(horizon_hours) || [0])) AS needed
          FROM shards GROUP BY ALL) USING (backtest_id)
    QUALIFY count(pred) OVER (PARTITION BY backtest_id, init_time) = needed
), base AS (
    SELECT backtest_id, init_time, horizon_mins,
           if(pred <= 0.000234::DOUBLE, 0, pred) * installedcapacity_mwp AS pred
    FROM (SELECT * FROM complete
          UNION ALL
          SELECT backtest_id, init_time, a.horizon_mins + 30, (a.pred + b.pred) / 2
          FROM complete a JOIN complete b USING (backtest_id, init_time)
          WHERE b.horizon_mins = a.horizon_mins + 60)
    JOIN national ON datetime_gmt = init_time
), intraday AS (SELECT * FROM forecasts WHERE model = 'intraday'),
horizons AS (
    SELECT backtest_id, horizon_mins, bool_or(is_base) AS in_base,
           bool_or(NOT is_base) AS in_intraday
    FROM (SELECT backtest_id, horizon_mins, true AS is_base FROM base
          UNION SELECT backtest_id, horizon_mins, false FROM intraday)
    GROUP BY ALL
), mixed AS (
    SELECT backtest_id, init_time, horizon_mins, init_time >= '2020-01-01 03:00:00' AS blended,
           dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no,
           CASE WHEN NOT blended OR NOT in_intraday THEN b.pred
                WHEN in_base AND horizon_mins IN (420, 450, 480)
                THEN i.pred * (510 - horizon_mins) / 120 + b.pred * (horizon_mins - 390) / 120
                ELSE i.pred END AS mw
    FROM (SELECT DISTINCT backtest_id, init_time FROM base WHERE init_time <= '2022-08-08 08:00:00')
    JOIN horizons USING (backtest_id)
    LEFT JOIN base b USING (backtest_id, init_time, horizon_mins)
    LEFT JOIN intraday i USING (backtest_id, init_time, horizon_mins)
)
SELECT backtest_id, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc,
       if(blended AND horizon_mins = 0, handed_on, mw) AS generation_mw, blended
FROM mixed
LEFT JOIN (SELECT backtest_id, run_no + 1 AS run_no, mw AS handed_on FROM mixed
           WHERE blended AND horizon_mins = 30) USING (backtest_id, run_no)
