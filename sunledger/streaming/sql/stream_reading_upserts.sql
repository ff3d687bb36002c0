-- uses: regional
SELECT * FROM regional
