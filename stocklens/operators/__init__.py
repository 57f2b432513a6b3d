"""Table-level operators: filters, grouped aggregates, joins and groupings."""
