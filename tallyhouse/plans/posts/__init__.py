"""Social posts: text features stored in a feature table, and topic models trained on them."""
