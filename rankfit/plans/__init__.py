"""Whole jobs: each function takes a session and the folder of input tables and returns
the job's result as a DataFrame."""
