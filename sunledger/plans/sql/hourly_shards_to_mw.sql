-- uses: shards_in_mw
SELECT * FROM shards_in_mw
