"""Column expressions shared by every layer, so that each business term has one definition."""
