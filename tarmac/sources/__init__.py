"""Readers: typed CSV files, tables of raw CSV lines, and stored tables."""
