"""Models fitted to race data: pace ratings, forecasts, pacing clusters and anomaly detection."""
