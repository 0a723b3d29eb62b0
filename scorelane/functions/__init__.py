"""Column-level helpers: names, text rules for raw lines, number formatting."""
