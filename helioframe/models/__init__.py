"""Machine learning jobs on the readings: estimation, forecasting, weather regime clustering and anomaly detection."""
