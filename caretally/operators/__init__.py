"""DataFrame operators not built into Spark: interval merging, day bitmasks and as-of joins."""
