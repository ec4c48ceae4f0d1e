"""Column expressions: dates, the sales target, error metrics and array arithmetic."""
