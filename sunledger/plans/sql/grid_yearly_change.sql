-- uses: time_totals
SELECT *, mean_total_mw - lag(mean_total_mw) OVER (ORDER BY year_no) AS change_mw,
       100 * change_mw / nullif(lag(mean_total_mw) OVER (ORDER BY year_no), 0) AS change_pct
FROM (SELECT year(datetime_gmt)::INT AS year_no, count(*) AS timesteps,
             avg(total_mw) AS mean_total_mw
      FROM time_totals GROUP BY ALL)
