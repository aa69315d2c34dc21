"""Column expressions: text cleaning, lenient numbers, mixed dates, rounding."""
