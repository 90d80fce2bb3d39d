-- uses: message_feed as feed, sale_columns
SELECT * FROM sale_columns
