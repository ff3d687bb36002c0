WITH valid AS (
    SELECT feed, gsp_id, datetime_gmt,
           if(isnan(generation_mw), NULL, generation_mw) AS generation_mw,
           if(isnan(capacity_mwp), NULL, capacity_mwp) AS capacity_mwp,
           if(isnan(installedcapacity_mwp), NULL, installedcapacity_mwp) AS installedcapacity_mwp
    FROM (SELECT 'national' AS feed, * FROM national_readings
          UNION ALL SELECT 'regional', * FROM region_readings)
    QUALIFY row_number() OVER (PARTITION BY feed, gsp_id, datetime_gmt
                               ORDER BY updated_gmt DESC) = 1
)
SELECT *, energy_gwh - lag(energy_gwh) OVER series AS energy_change_gwh,
       100 * energy_change_gwh / nullif(lag(energy_gwh) OVER series, 0) AS energy_change_pct,
       max_installed_mwp - lag(max_installed_mwp) OVER series AS capacity_change_mwp,
       100 * capacity_change_mwp / nullif(lag(max_installed_mwp) OVER series, 0)
           AS capacity_change_pct
FROM (SELECT feed, gsp_id, year(datetime_gmt)::INT AS year_no,
             coalesce(sum(generation_mw), 0) / 2000 AS energy_gwh,
             avg(generation_mw) AS mean_generation_mw,
             avg(100 * generation_mw / nullif(capacity_mwp, 0)) AS mean_utilisation,
             max(installedcapacity_mwp) AS max_installed_mwp
      FROM valid GROUP BY feed, gsp_id, year_no)
WINDOW series AS (PARTITION BY feed, gsp_id ORDER BY year_no)
