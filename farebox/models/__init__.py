"""Models trained on clean trips: prediction, forecasting, clustering and anomaly detection."""
