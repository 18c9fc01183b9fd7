-- uses: open_amounts
SELECT * EXCLUDE (family) FROM open_amounts WHERE family = '40'
