-- uses: delivered
SELECT backtest_id, created FROM delivered d WHERE created IS NOT NULL GROUP BY backtest_id, created
HAVING count(DISTINCT model)
       = (SELECT count(DISTINCT model) FROM delivered WHERE backtest_id = d.backtest_id)
