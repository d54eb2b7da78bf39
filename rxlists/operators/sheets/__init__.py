"""Transform cell grids into clean rows and audit the results."""
