"""Table-level transformations: every function takes and returns DataFrames."""
