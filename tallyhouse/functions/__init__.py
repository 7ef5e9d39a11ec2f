"""Column expressions: load clock, validity dates, time windows and seeded randomness."""
