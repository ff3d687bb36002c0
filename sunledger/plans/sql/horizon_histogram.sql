-- uses: delivered
SELECT backtest_id, model, horizon_mins, horizon_mins / 60 AS horizon_hours, count(*) AS row_count
FROM delivered WHERE horizon_mins IS NOT NULL GROUP BY ALL
