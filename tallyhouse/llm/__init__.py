"""Prepare a text corpus for training: archive, clean, search, tokenize and pack it."""
