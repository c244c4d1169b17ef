"""The twelve business reports.

Each report takes the path of a stored warehouse, or an operational source from which it derives
only the tables it needs. Facts are aggregated by key before joining dimensions, which keeps name
columns out of fact shuffles and prevents large customers from skewing the joins.
"""
