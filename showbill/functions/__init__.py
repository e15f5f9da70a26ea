"""Column expressions for wall-clock time, exact arithmetic, text and scheduling rules."""
