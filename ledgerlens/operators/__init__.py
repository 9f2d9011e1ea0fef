"""The analyses, one module per business area; each function maps DataFrames to a DataFrame."""
