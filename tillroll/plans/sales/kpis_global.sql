-- uses: line_feed as feed, sales, headline_figures
SELECT * FROM headline_figures
