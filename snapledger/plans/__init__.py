"""Restartable end-to-end jobs that combine operators with their reads and writes."""
