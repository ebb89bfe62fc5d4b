"""Models that predict monthly totals from per-user feature vectors."""
