-- uses: errors, shared_inits
SELECT backtest_id, model, horizon_mins, count(error) AS n, avg(abs(error)) AS mae,
       avg(error) AS mbe
FROM errors JOIN shared_inits USING (backtest_id, created) GROUP BY ALL
