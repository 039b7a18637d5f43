"""Read-only checks on deliveries, raw records, lookups and stored tables."""
