"""Read the order system's extracts and write tables so that readers see only committed data."""
