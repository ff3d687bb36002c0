-- uses: hourly_in_mw
SELECT * FROM hourly_in_mw
