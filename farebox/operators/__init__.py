"""Table-level operators: plain functions from DataFrames to DataFrames that
know nothing about the transit dataset."""
