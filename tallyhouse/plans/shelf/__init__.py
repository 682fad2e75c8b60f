"""Out-of-stock and on-shelf availability alerts over a daily inventory panel."""
