"""DataFrame operators: cleaning, joins, keyed merges, profiling, ordering, graphs."""
