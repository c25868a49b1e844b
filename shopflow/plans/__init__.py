"""Named reports: each function takes (spark, base folder, parameters) and returns a DataFrame.

They read the input tables, compose operators and leave planning to Catalyst.
"""
