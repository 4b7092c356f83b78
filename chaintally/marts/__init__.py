"""Models that transform landed rows into marts, and the dashboard metrics built on them."""
