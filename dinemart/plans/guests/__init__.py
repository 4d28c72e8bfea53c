"""Reports on guest behaviour over time."""
