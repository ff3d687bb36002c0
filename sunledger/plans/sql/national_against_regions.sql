-- uses: regional
WITH usable AS (SELECT * FROM regional WHERE generation_mw IS NOT NULL AND capacity_mwp > 0)
SELECT datetime_gmt::DATE AS period_date, count(*) AS periods,
       sum(generation_mw) / 2 AS national_mwh, sum(mw) / 2 AS regional_mwh,
       100 * sum(generation_mw) / sum(capacity_mwp) AS national_utilisation,
       100 * sum(mw) / sum(mwp) AS regional_utilisation,
       regional_mwh / nullif(national_mwh, 0) AS energy_ratio
FROM usable
JOIN (SELECT datetime_gmt, sum(generation_mw) AS mw, sum(capacity_mwp) AS mwp FROM usable
      WHERE gsp_id <> 0 GROUP BY ALL) USING (datetime_gmt)
WHERE gsp_id = 0 GROUP BY period_date
