"""Cleaning and profiling of raw CSV exports from a cafe's point-of-sale (POS) system."""
