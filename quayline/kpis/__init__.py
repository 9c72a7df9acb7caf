"""Named KPI views and related exploratory analyses."""
