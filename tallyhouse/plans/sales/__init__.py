"""The denormalized sales table and the customer features and sketches derived from it."""
