-- The latest revision of each national period.
SELECT gsp_id, datetime_gmt,
       if(isnan(generation_mw), NULL, generation_mw) AS generation_mw,
       if(isnan(capacity_mwp), NULL, capacity_mwp) AS capacity_mwp,
       if(isnan(installedcapacity_mwp), NULL, installedcapacity_mwp) AS installedcapacity_mwp
FROM national_readings
QUALIFY row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) = 1
