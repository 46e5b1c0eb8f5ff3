"""Batch jobs that load the warehouse and publish tables from it."""
