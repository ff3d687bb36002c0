-- uses: national
WITH by_month AS (
    SELECT month(datetime_gmt)::INT AS m, avg(100 * generation_mw / nullif(capacity_mwp, 0)) AS u
    FROM national GROUP BY m HAVING u IS NOT NULL
), whole AS (
    SELECT min(datetime_gmt) AS opens, max(datetime_gmt) AS last_end, count(*) AS periods,
           last(installedcapacity_mwp ORDER BY datetime_gmt)
               / nullif(first(installedcapacity_mwp ORDER BY datetime_gmt), 0) AS ratio,
           nullif(count(*) FILTER (generation_mw > 0), 0) / 2
               / count(DISTINCT datetime_gmt::DATE) AS daylight_hours
    FROM national
)
SELECT opens - to_minutes(30) AS first_start, last_end, periods,
       CASE WHEN ratio >= 0 THEN pow(ratio, 1 / nullif(year(last_end) - year(opens), 0)) - 1
       END AS annual_growth,
       best.m AS best_month, best.u AS best_utilisation,
       worst.m AS worst_month, worst.u AS worst_utilisation,
       (SELECT hour(datetime_gmt)::INT AS h FROM national WHERE generation_mw IS NOT NULL
        GROUP BY h ORDER BY round(avg(generation_mw), 9) DESC, h LIMIT 1) AS peak_hour,
       daylight_hours
FROM whole
LEFT JOIN (SELECT * FROM by_month ORDER BY round(u, 9) DESC, m LIMIT 1) best ON true
LEFT JOIN (SELECT * FROM by_month ORDER BY round(u, 9), m LIMIT 1) worst ON true
