-- uses: delivered, national
SELECT d.*, n.generation_mw AS observed, d.generation_mw - n.generation_mw AS error
FROM delivered d JOIN national n ON end_datetime_utc = datetime_gmt
