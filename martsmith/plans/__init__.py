"""Jobs and reports, with one package per domain. Each package defines its entry points in ``queries``."""
