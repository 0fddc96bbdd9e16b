"""Small statistical models of demand, loyalty and satisfaction, each evaluated on an out-of-time holdout set."""
