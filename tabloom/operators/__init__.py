"""DataFrame operators: deduplication, ranking, splits, scaling, encoding, metrics."""
