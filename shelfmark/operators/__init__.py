"""DataFrame-to-DataFrame transformations. Operators do not take file paths."""
