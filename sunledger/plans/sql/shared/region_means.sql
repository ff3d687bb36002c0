-- uses: regional
SELECT gsp_id,
       avg(generation_mw) AS mean_generation_mw,
       avg(capacity_mwp) AS mean_capacity_mwp,
       avg(installedcapacity_mwp) AS mean_installedcapacity_mwp,
       CASE WHEN avg(capacity_mwp) = 0 THEN 0
            ELSE 100 * avg(generation_mw) / avg(capacity_mwp) END AS capacity_factor,
       count(*) FILTER (generation_mw > 0) > 0 AS is_active
FROM regional GROUP BY gsp_id
