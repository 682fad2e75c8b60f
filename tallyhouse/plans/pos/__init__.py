"""Batch and streaming jobs that compute stock from point-of-sale (POS) messages and counts."""
