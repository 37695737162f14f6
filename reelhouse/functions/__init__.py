"""Column expressions shared by the operators: text, JSON bodies, ids and hashes."""
