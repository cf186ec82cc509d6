"""Profile, validate and audit the sources and the lake."""
