"""Scans, sources and sinks: layer tables, landing listings, delimited files,
the Bronze load and report publication."""
