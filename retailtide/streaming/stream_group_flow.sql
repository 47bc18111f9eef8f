-- uses: feed_group_rows
SELECT * FROM feed_group_rows
