"""DataFrame-to-DataFrame operators: table repair, filters, joins, graph mapping and merging."""
