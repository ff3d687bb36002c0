-- uses: regional
SELECT gsp_id, datetime_gmt, datetime_gmt::DATE AS period_date,
       hour(datetime_gmt)::INT AS hour_of_day,
       month(datetime_gmt)::INT AS month_no, year(datetime_gmt)::INT AS year_no,
       dayofyear(datetime_gmt)::INT AS day_of_year, dayname(datetime_gmt) AS day_name,
       100 * generation_mw / nullif(capacity_mwp, 0) AS capacity_utilisation
FROM regional
