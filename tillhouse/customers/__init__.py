"""Customer-level analytics: purchase profiles, retention and identity resolution."""
