"""Text corpus operators for preparing training data: cleaning, deduplication, counting, mixing and sharding."""
