"""The jobs, one module per domain; each takes (spark, data folder) and returns a DataFrame."""
