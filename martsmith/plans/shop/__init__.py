"""The multi-currency shop warehouse: a star schema fully refreshed from its source on every run."""
