SELECT backtest_id, model, line_no,
       coalesce(array_to_string([coalesce(string_split(l.line_text, ',')[i], '')
                                 FOR i IN generate_series(1, len(headers))
                                 IF headers[i][:3] NOT IN ('p10', 'p90')], ','), '') AS line_text
FROM wide_lines l
JOIN (SELECT backtest_id, model, string_split(line_text, ',') AS headers FROM wide_lines
      WHERE line_no = 0) USING (backtest_id, model)
WHERE l.line_text <> ''
