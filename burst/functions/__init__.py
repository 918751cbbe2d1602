"""Column expressions: dates, text and address rules, CSV field splitting."""
