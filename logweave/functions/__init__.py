"""Column expressions: strict number and time parsing, line splitting and tokenizing."""
