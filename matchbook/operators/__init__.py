"""DataFrame-to-DataFrame operators of the reconciliation: picks, joins, matching,
comparison, table updates and data-quality checks."""
