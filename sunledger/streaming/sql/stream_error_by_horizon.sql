-- uses: errors
SELECT backtest_id, model, horizon_mins, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS mbe
FROM errors WHERE created IS NOT NULL AND error IS NOT NULL GROUP BY ALL
