"""DataFrame operators: windows, keyed and as-of joins, checks, upserts."""
