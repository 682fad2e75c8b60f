"""Ingestion of photo directories into a table, with each photo's label and pixel dimensions."""
