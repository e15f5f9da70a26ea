"""Business logic as transformations from tables to DataFrames. Operators do not publish their results."""
