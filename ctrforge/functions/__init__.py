"""Column expressions shared by the operators: time parts, codes, hashing."""
