-- uses: errors
-- Each model's mean error for a creation time and period.
SELECT backtest_id, created, end_datetime_utc, model, avg(generation_mw) - max(observed) AS miss
FROM errors WHERE created IS NOT NULL AND error IS NOT NULL
GROUP BY backtest_id, created, end_datetime_utc, model
