"""Generic DataFrame operators: cleaning, joins and aggregates."""
