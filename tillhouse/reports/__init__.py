"""On-demand reports on sales, products, traffic, satisfaction and logistics."""
