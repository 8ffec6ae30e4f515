"""Daily share prices: summaries, stock screening, reshaping and date schedules."""
