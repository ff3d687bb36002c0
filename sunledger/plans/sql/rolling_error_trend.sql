-- uses: errors
SELECT DISTINCT ON (backtest_id, model, target_date)
       backtest_id, model, target_date, count(*) OVER today AS n, avg(abs(error)) OVER today AS mae,
       count(*) OVER recent AS n_7d, avg(abs(error)) OVER recent AS mae_7d,
       avg(error) OVER recent AS mbe_7d
FROM (SELECT *, end_datetime_utc::DATE AS target_date FROM errors WHERE error IS NOT NULL)
WINDOW today AS (PARTITION BY backtest_id, model, target_date),
       recent AS (PARTITION BY backtest_id, model ORDER BY target_date
                  RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
