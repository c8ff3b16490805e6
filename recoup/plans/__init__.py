"""Jobs over the input tables: each takes (spark, root) and returns a DataFrame."""
