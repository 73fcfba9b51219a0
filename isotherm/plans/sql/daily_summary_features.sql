-- The daily summaries that lack nothing.
-- uses: daily_summaries
SELECT * FROM daily_summaries WHERE COLUMNS(*) IS NOT NULL
