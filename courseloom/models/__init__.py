"""Models trained on the archive: next-term demand forecasts, subjects, topics and similarity."""
