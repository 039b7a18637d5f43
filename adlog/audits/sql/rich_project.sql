-- uses: rich_records
SELECT * EXCLUDE (pending) FROM rich_records
