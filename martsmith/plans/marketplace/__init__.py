"""The marketplace warehouse: an incrementally loaded star schema, its reports and its audits."""
