"""Relational operators: graph building, PageRank rounds, regression, vector sums."""
