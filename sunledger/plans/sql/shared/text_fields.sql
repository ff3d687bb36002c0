-- Every field of both tables of lines, with its value as a time and as a number.
SELECT *,
       CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                          || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(field[:19] AS TIMESTAMP)
                 - to_minutes(coalesce(try_cast(field[20:22] AS INT) * 60
                                       + try_cast(field[20] || field[24:25] AS INT), 0))
       END AS as_time,
       CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE) END AS as_number
FROM (SELECT * EXCLUDE (line_text), unnest(string_split(line_text, ',')) AS field,
             (generate_subscripts(string_split(line_text, ','), 1) - 1)::INT AS column_no
      FROM (SELECT 'wide' AS kind, backtest_id, model AS file, line_no, line_text FROM wide_lines
            UNION ALL
            SELECT 'delivery', backtest_id, file_name, line_no, line_text FROM delivery_lines)
      WHERE line_text <> '' OR line_no = 0)
