-- uses: case_errors
SELECT backtest_id, a.model AS model_a, b.model AS model_b, count(*) AS n,
       avg(abs(a.miss)) AS mae_a, avg(abs(b.miss)) AS mae_b,
       count(*) FILTER (abs(b.miss) - abs(a.miss) > 1e-6) AS wins_a,
       count(*) FILTER (abs(a.miss) - abs(b.miss) > 1e-6) AS wins_b,
       count(*) FILTER (abs(abs(a.miss) - abs(b.miss)) <= 1e-6) AS draws
FROM case_errors a JOIN case_errors b USING (backtest_id, created, end_datetime_utc)
WHERE a.model < b.model GROUP BY ALL
