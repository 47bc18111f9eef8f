-- uses: read_feed_files
-- The landed lines that are not malformed, in the layout of the raw feed.
SELECT * EXCLUDE (file_id, line_no, malformed), NULL AS name FROM read_feed_files WHERE NOT malformed
