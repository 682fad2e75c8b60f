"""Next-order product recommendations and the baseline they are evaluated against."""
