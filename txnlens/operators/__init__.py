"""DataFrame transformations for cleaning, mapping and analysis."""
