"""Jobs and queries over the curated and metric layers."""
