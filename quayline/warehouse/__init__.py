"""Data ingestion: landing, cleaning, loading, staging, upserts, the reporting store and the calendar dimension."""
