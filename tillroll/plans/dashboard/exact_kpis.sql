-- uses: stored_once as sales, headline_figures
SELECT * FROM headline_figures
