"""Shared test helpers: result comparison, synthetic tables and a reference parser for landing files."""
