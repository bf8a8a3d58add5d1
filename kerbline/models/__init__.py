"""Models trained on historical trips: duration and destination prediction, demand forecasting and anomaly detection."""
