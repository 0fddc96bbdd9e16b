"""Scheduled job entry points: ingestion, validation, full refresh and KPI exports."""
