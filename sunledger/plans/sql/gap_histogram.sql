-- uses: init_gaps
SELECT backtest_id, model, gap_mins, count(*) AS gaps
FROM init_gaps WHERE gap_mins IS NOT NULL GROUP BY ALL
