"""Composite reports: the dashboard's pages and the jobs built on them."""
