"""Build the bronze, silver and gold layers."""
