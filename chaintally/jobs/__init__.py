"""End-to-end jobs. Each is a plain function that a scheduler can call and safely rerun."""
