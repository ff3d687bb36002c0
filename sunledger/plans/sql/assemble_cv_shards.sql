-- uses: assembled
SELECT * FROM assembled
