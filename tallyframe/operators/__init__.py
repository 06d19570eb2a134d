"""DataFrame building blocks: each takes DataFrames and column names, returns a DataFrame."""
