"""Bag-of-words vectors and cosine similarity for articles."""
