"""Readers and writers: typed tables, versioned publication, the raw archive."""
