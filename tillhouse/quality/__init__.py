"""Data quality rules for the extracts (integrity, accounting, timing) and the validation report that runs them."""
