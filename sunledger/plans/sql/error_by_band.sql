-- uses: errors, shared_inits
SELECT backtest_id, model, band, count(*) AS horizons, avg(size) AS mae, avg(bias) AS mbe
FROM (SELECT backtest_id, model, horizon_mins, avg(abs(error)) AS size, avg(error) AS bias
      FROM errors JOIN shared_inits USING (backtest_id, created)
      WHERE error IS NOT NULL GROUP BY ALL)
JOIN (VALUES ('0-8', NULL, 480), ('0-36', NULL, 2160), ('8-36', 480, 2160)) bands(band, low, high)
  ON horizon_mins <= high AND (low IS NULL OR horizon_mins > low)
GROUP BY ALL
