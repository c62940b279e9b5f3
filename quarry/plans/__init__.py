"""Jobs built from the operators; each takes DataFrames and returns a DataFrame."""
