-- uses: errors
SELECT model, coalesce(m, -1)::INT AS month_no, coalesce(h, -1)::INT AS hour_of_day,
       count(*) AS n, avg(abs(error)) AS mae, avg(error) AS mbe
FROM (SELECT *, month(end_datetime_utc) AS m, hour(end_datetime_utc) AS h FROM errors)
WHERE error IS NOT NULL GROUP BY model, CUBE (m, h)
