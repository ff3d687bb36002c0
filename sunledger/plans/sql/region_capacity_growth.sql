-- uses: regional
SELECT gsp_id, opens - to_minutes(30) AS first_start, last_end, periods,
       CASE WHEN ratio >= 0 THEN pow(ratio, 1 / nullif(year(last_end) - year(opens), 0)) - 1
       END AS annual_growth,
       daylight_hours
FROM (SELECT gsp_id, min(datetime_gmt) AS opens, max(datetime_gmt) AS last_end, count(*) AS periods,
             last(installedcapacity_mwp ORDER BY datetime_gmt)
                 / nullif(first(installedcapacity_mwp ORDER BY datetime_gmt), 0) AS ratio,
             nullif(count(*) FILTER (generation_mw > 0), 0) / 2
                 / count(DISTINCT datetime_gmt::DATE) AS daylight_hours
      FROM regional GROUP BY gsp_id)
