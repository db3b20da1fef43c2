"""Column expressions for text cleaning, forum fields, dates, sampling and statistics."""
