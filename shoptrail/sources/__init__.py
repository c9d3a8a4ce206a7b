"""Readers for topic records, catalogs, offset commits and metric samples."""
