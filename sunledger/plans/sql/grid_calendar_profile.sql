-- uses: calendar_totals
SELECT * FROM calendar_totals
