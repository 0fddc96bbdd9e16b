"""Streaming jobs that incrementally update stored results as extract files arrive.

Late rows and duplicates can arrive after any delay, so no watermark is safe. State is therefore kept in warehouse
tables rather than on executors. Each micro-batch appends to those tables or rewrites only the affected partitions.
"""
