"""Readers for the CSV export, the JSON feed and the landing tables."""
