"""Models trained on posts: language identification, topics, forecasting, shape clustering and automation detection."""
