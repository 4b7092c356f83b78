"""Payment graph algorithms, implemented as iterative joins and aggregations."""
