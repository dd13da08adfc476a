"""Whole jobs: each function builds one logical plan from input DataFrames."""
