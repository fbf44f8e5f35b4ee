"""Composed jobs: each ``run_*`` function reads landed tables from a folder
and returns the job's DataFrame; the pure plans take DataFrames."""
