-- uses: delivered
SELECT backtest_id, model, creation_date, count(created) AS row_count,
       avg(capacity_mwp) AS mean_capacity_mwp
FROM (SELECT backtest_id, model,
             unnest(generate_series(min(created)::DATE, max(created)::DATE,
                                    INTERVAL 1 DAY))::DATE AS creation_date
      FROM delivered GROUP BY backtest_id, model)
LEFT JOIN (SELECT *, created::DATE AS creation_date FROM delivered)
     USING (backtest_id, model, creation_date)
GROUP BY ALL
