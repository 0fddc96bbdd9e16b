"""Incremental warehouse updates that avoid a full rebuild. Every step is idempotent and safe to restart."""
