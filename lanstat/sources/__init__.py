"""Readers of the stored cubes and landed documents, and the CSV export sink."""
