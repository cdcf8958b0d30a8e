"""DataFrame-to-DataFrame operators: deduplication, quality checks, reports and history."""
