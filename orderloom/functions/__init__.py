"""Column expressions: dates, money, text widths and most frequent values."""
