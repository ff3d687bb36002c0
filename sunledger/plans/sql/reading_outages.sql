-- uses: regional
SELECT *, (SELECT count(*) FROM regional r
           WHERE r.gsp_id = o.gsp_id AND generation_mw IS NULL AND datetime_gmt > last_good_time
             AND datetime_gmt < coalesce(next_good_time, 'infinity')) AS null_readings
FROM (SELECT gsp_id, datetime_gmt AS last_good_time,
             lead(datetime_gmt) OVER (PARTITION BY gsp_id ORDER BY datetime_gmt) AS next_good_time,
             date_diff('minute', datetime_gmt, coalesce(next_good_time, closes)) AS gap_mins
      FROM regional, (SELECT max(datetime_gmt) AS closes FROM regional)
      WHERE generation_mw IS NOT NULL QUALIFY gap_mins > 30) o
