-- uses: delivered
SELECT * EXCLUDE (batch_no, horizon_mins) RENAME (created AS forecasting_creation_datetime_utc)
FROM delivered
ANTI JOIN (SELECT backtest_id, model FROM delivered WHERE created IS NOT NULL
           GROUP BY backtest_id, model, created HAVING count(DISTINCT batch_no) > 1)
     USING (backtest_id, model)
