"""Column expressions: date and time arithmetic, feature scaling and strict text parsing."""
