"""DataFrame transformations that define each layer's tables. Nothing here writes data."""
