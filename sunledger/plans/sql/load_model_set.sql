-- uses: text_fields
WITH fields AS (
    SELECT * FROM text_fields f
    WHERE kind = 'delivery'
      AND (file LIKE '%.csv.gz' OR file LIKE '%.csv' AND NOT EXISTS (
          SELECT 1 FROM delivery_lines
          WHERE backtest_id = f.backtest_id AND file_name = file || '.gz'))
), headers AS (
    SELECT backtest_id, file, field AS header, min(column_no) AS column_no
    FROM fields WHERE line_no = 0 GROUP BY ALL
)
SELECT backtest_id, regexp_replace(file, '\.csv(\.gz)?$', '') AS model, line_no,
       max(as_time) FILTER (header = 'forecasting_creation_datetime_utc')
           AS forecasting_creation_datetime_utc,
       max(as_time) FILTER (header = 'start_datetime_utc') AS start_datetime_utc,
       max(as_time) FILTER (header = 'end_datetime_utc') AS end_datetime_utc,
       max(as_number) FILTER (header = 'capacity_mwp') AS capacity_mwp,
       max(as_number) FILTER (header = 'generation_mw_p10') AS generation_mw_p10,
       max(as_number) FILTER (header = 'generation_mw_p90') AS generation_mw_p90,
       max(as_number) FILTER (header = 'generation_mw') AS generation_mw
FROM fields LEFT JOIN headers USING (backtest_id, file, column_no)
SEMI JOIN (SELECT backtest_id, file FROM headers) USING (backtest_id, file)
WHERE line_no > 0 GROUP BY ALL
