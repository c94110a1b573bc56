"""DataFrame operators: staging, hourly maxima, as-of lookups, checks, intervals and profiles."""
