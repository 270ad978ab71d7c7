"""Column expressions: timezone-naive time arithmetic, display labels and strict JSON parsing."""
