"""Jobs: each reads stored tables from a data folder and returns the result as a DataFrame."""
