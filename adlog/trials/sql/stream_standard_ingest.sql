-- uses: standard_load
SELECT * FROM standard_load
