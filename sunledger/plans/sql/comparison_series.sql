-- uses: shared_inits, national
WITH chosen AS (
    SELECT backtest_id, list(created ORDER BY created)[least(121, count(*))] AS created
    FROM shared_inits GROUP BY backtest_id
)
SELECT backtest_id, created AS init_time, model AS series, end_datetime_utc, generation_mw
FROM delivered JOIN chosen USING (backtest_id, created)
UNION ALL
SELECT backtest_id, created, 'observed', datetime_gmt, generation_mw
FROM chosen JOIN national
  ON datetime_gmt >= created + to_minutes(30) AND datetime_gmt::DATE <= created::DATE + 1
