"""Road safety reports over typed collision records from any source."""
