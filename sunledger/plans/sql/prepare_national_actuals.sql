-- uses: national
SELECT datetime_gmt - to_minutes(30) AS start_datetime_utc, datetime_gmt AS end_datetime_utc,
       generation_mw, capacity_mwp, installedcapacity_mwp
FROM national
