-- uses: filled_grid
WITH totals AS (
    SELECT datetime_gmt, coalesce(sum(generation_mw), 0) AS total_mw FROM filled_grid GROUP BY ALL
), calendar_totals AS (
    SELECT 'hour' AS grain, range::INT AS bucket_no, coalesce(avg(total_mw), 0) AS mean_total_mw
    FROM range(24) LEFT JOIN totals ON hour(datetime_gmt) = range GROUP BY ALL
    UNION ALL
    SELECT 'month', range::INT, coalesce(avg(total_mw), 0)
    FROM range(1, 13) LEFT JOIN totals ON month(datetime_gmt) = range GROUP BY ALL
)
SELECT min(datetime_gmt) AS first_time, max(datetime_gmt) AS last_time,
       count(DISTINCT gsp_id) AS regions, max(gsp_id) AS max_gsp_id,
       regions * count(DISTINCT datetime_gmt) AS cells,
       avg(generation_mw) AS generation_mean, max(generation_mw) AS generation_max,
       cells - count(generation_mw) AS generation_missing,
       100 * generation_missing / cells AS generation_missing_pct,
       avg(capacity_mwp) AS capacity_mean, max(capacity_mwp) AS capacity_max,
       cells - count(capacity_mwp) AS capacity_missing,
       100 * capacity_missing / cells AS capacity_missing_pct,
       avg(installedcapacity_mwp) AS installed_mean, max(installedcapacity_mwp) AS installed_max,
       cells - count(installedcapacity_mwp) AS installed_missing,
       100 * installed_missing / cells AS installed_missing_pct,
       count(DISTINCT gsp_id) FILTER (generation_mw > 0) AS active_regions,
       (SELECT bucket_no FROM calendar_totals WHERE grain = 'hour'
        ORDER BY round(mean_total_mw, 9) DESC, bucket_no LIMIT 1) AS peak_hour,
       (SELECT monthname(make_date(2000, bucket_no, 1)) FROM calendar_totals WHERE grain = 'month'
        ORDER BY round(mean_total_mw, 9) DESC, bucket_no LIMIT 1) AS best_month,
       (SELECT monthname(make_date(2000, bucket_no, 1)) FROM calendar_totals WHERE grain = 'month'
        ORDER BY round(mean_total_mw, 9), bucket_no LIMIT 1) AS worst_month
FROM filled_grid
