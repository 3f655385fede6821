"""The shop jobs, as functions from DataFrames to DataFrames."""
