"""DataFrame operators: dedup, periods and snapshots, lag tables, trend columns."""
