-- uses: delivered
SELECT backtest_id, model, created AS init_time, min(batch_no) AS first_batch,
       max(batch_no) AS last_batch, count(*) AS row_count
FROM delivered WHERE created IS NOT NULL GROUP BY ALL HAVING count(DISTINCT batch_no) > 1
