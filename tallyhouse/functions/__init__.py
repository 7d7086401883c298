"""Column expressions shared by the operators: dates, hashes, row-level validation rules and measures."""
