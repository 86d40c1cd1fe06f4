"""Column expressions for parsing, exact rounding, dates, URLs, seeded random values and classifier scores."""
