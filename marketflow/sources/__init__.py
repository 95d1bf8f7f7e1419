"""Readers and writers: topics, product files, the catalog, versioned tables."""
