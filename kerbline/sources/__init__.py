"""Readers for stored tables, source CSV files and the live feed."""
