"""Models trained on transfers. Feature aggregation and training both run on the cluster."""
