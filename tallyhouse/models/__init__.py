"""Shared utilities for Spark ML training jobs: preparing data and saving models by name."""
