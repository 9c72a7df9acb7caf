"""Features, models and the model registry for demand, service anomalies, churn and stockouts."""
