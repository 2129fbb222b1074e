"""DataFrame -> DataFrame operators: filters, joins, aggregates, windows,
statistics, spatial and graph joins, page extraction and map/reduce."""
