-- uses: forecasts
WITH horizons AS (
    SELECT backtest_id, horizon_mins, bool_or(model = 'intraday') AS in_intraday,
           bool_or(model = 'long_range') AS in_base
    FROM (SELECT backtest_id, horizon_mins, model FROM forecasts
          WHERE model IN ('intraday', 'long_range')
          UNION SELECT backtest_id, 0, '' FROM forecasts)
    GROUP BY ALL
), mixed AS (
    SELECT backtest_id, init_time, horizon_mins, init_time >= '2020-01-01 03:00:00' AS blended,
           dense_rank() OVER (PARTITION BY backtest_id ORDER BY init_time) AS run_no,
           CASE WHEN NOT blended OR NOT in_intraday THEN b.pred
                WHEN in_base AND horizon_mins IN (420, 450, 480)
                THEN i.pred * (510 - horizon_mins) / 120 + b.pred * (horizon_mins - 390) / 120
                ELSE i.pred END AS mw
    FROM (SELECT DISTINCT backtest_id, init_time FROM forecasts
          WHERE model = 'long_range' AND init_time <= '2022-08-08 08:00:00')
    JOIN horizons USING (backtest_id)
    LEFT JOIN (SELECT * FROM forecasts WHERE model = 'long_range') b
         USING (backtest_id, init_time, horizon_mins)
    LEFT JOIN (SELECT * FROM forecasts WHERE model = 'intraday') i
         USING (backtest_id, init_time, horizon_mins)
)
SELECT backtest_id, init_time, horizon_mins,
       if(blended AND horizon_mins = 0, handed_on, mw) AS pred, blended
FROM mixed
LEFT JOIN (SELECT backtest_id, run_no + 1 AS run_no, mw AS handed_on FROM mixed
           WHERE blended AND horizon_mins = 30) USING (backtest_id, run_no)
