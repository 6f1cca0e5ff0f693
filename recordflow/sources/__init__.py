"""Readers, sinks and the versioned table store."""
