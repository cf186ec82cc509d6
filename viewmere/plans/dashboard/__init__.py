"""Jobs that build the dashboard tables."""
