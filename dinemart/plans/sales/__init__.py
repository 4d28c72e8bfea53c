"""Sales reports by place and cuisine."""
