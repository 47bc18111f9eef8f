-- uses: tick_rows
SELECT * FROM tick_rows
