"""Dataset-agnostic table operators that are resilient to key skew."""
