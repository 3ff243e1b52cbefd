"""DataFrame-to-DataFrame operators: zone joins, key checks, aggregates, table changes."""
