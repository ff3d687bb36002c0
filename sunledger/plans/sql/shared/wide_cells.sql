-- uses: text_fields
WITH fields AS (SELECT * FROM text_fields WHERE kind = 'wide'),
headers AS (
    SELECT backtest_id, file, column_no, field AS header,
           regexp_extract(field, '^(p10 |p90 |)(\d+(?:\.\d+)?) Hour Forecast$',
                          ['prefix', 'hours']) AS part,
           try_cast(part['hours'] AS DECIMAL(24, 12)) AS hour_count
    FROM fields WHERE line_no = 0 AND column_no > 0 AND contains(field, 'Hour Forecast')
)
SELECT backtest_id, file AS model, line_no, column_no, init_time,
       coalesce(part.prefix || round(hour_count, 1) || ' Hour Forecast', header) AS header,
       CASE WHEN hour_count IS NOT NULL
            THEN coalesce(nullif(trim(part.prefix), ''), 'pred') END AS quantile_name,
       round(hour_count * 60)::INT AS horizon_mins,
       as_number AS cell_value
FROM (SELECT backtest_id, file, line_no, as_time AS init_time FROM fields
      WHERE line_no > 0 AND column_no = 0 AND as_time IS NOT NULL)
JOIN headers USING (backtest_id, file)
LEFT JOIN fields USING (backtest_id, file, line_no, column_no)
