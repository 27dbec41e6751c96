"""The star schema as DataFrames: dimensions, facts, integrity checks and marts."""
