"""Scans and sinks: table reads, JSON event files, zone reads and writes."""
