"""Reusable DataFrame operators: extremes with their rows, ranking, rule checks,
sparse cells and documents, and approximate quantiles."""
