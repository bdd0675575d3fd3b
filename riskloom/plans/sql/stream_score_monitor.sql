SELECT * FROM daily_scores
