"""Sinks: document collections, JSON push receivers and topic publishing."""
