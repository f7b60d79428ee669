"""Readers that parse landing zone files into rows and separate out invalid input."""
