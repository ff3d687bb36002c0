-- uses: shared_inits
SELECT backtest_id, model, count(DISTINCT created) AS inits,
       count(*) OVER (PARTITION BY backtest_id) AS models,
       (SELECT count(*) FROM shared_inits WHERE backtest_id = d.backtest_id) AS common_inits
FROM delivered d GROUP BY backtest_id, model
