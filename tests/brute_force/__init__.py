"""Pure-Python reference implementations of each job, written for clarity and independent of the library.

Each one is named after its job, takes the input tables, and yields the expected rows as tuples.
"""
