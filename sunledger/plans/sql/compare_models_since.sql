-- uses: errors
SELECT backtest_id, model, horizon_mins, count(error) AS n, avg(abs(error)) AS mae,
       avg(error) AS mbe
FROM errors WHERE created IS NOT NULL AND end_datetime_utc >= '2022-01-01' GROUP BY ALL
