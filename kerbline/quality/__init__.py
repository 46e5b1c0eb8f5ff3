"""Data quality audits of the export and the feed."""
