"""Column expressions shared by the operators: missing tokens, split hashing, scaling, JSON."""
