"""Data products composed from the operators. Functions take DataFrames and
return lazy DataFrames; only the master load runs a job of its own (column
type inference)."""
