"""Data quality and governance: contracts, validation, profiles, freshness and the catalog."""
