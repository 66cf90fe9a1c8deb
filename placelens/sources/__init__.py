"""Readers and writers: input tables, collector JSON lines, versioned store."""
