"""Data marts aggregated from the star schema, and the dashboard queries that read them."""
