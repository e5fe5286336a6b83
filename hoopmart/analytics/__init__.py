"""Analytics beyond the standard reports: careers, matchups, the teammate graph and warehouse-wide aggregates."""
