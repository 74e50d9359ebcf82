"""DataFrame operators: cleaning, deduplication, aggregates, quality rules and versioned tables."""
