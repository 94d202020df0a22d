"""DataFrame operators: degrees, joins, traversals, ranks and clustering."""
