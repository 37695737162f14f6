"""DataFrame operators of the store: each takes tables (and parameters) and returns frames."""
