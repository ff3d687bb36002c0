-- uses: regional
SELECT datetime_gmt, coalesce(sum(generation_mw), 0) AS total_mw,
       coalesce(sum(generation_mw) FILTER (gsp_id <> 0), 0) AS regional_mw,
       count(generation_mw) AS reporting_regions
FROM regional GROUP BY datetime_gmt
