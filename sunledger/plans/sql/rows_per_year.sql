-- uses: delivered
SELECT backtest_id, model, year(created)::INT AS creation_year, count(*) AS row_count
FROM delivered WHERE created IS NOT NULL GROUP BY ALL
