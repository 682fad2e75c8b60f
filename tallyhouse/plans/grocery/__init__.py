"""Grocery order history ingestion, plus features and labels for a product recommender."""
