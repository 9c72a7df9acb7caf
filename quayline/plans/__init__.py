"""End-to-end pipelines for the warehouse refresh, model training and investigations."""
