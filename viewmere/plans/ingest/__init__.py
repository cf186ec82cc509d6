"""Read, validate and load landing files."""
