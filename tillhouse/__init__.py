"""A retail data warehouse on PySpark: extract validation, star schema, marts and KPIs."""
