"""Marketplace reports. Each takes ``Marts``, so it can run on the warehouse or directly on the source tables."""
