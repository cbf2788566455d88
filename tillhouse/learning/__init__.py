"""Models trained on sales: segments, predictions, forecasts, recommendations and audit scores."""
