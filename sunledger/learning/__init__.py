"""Small models fitted to large tables.

Spark aggregates the rows into sufficient statistics whose size does not grow with the data; only
those are passed to NumPy.
"""
