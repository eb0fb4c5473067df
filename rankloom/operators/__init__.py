"""DataFrame transformations for lookups, ranking, fitting, metrics and search."""
