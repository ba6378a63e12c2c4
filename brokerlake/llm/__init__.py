"""Operators that turn a web crawl into training data for language models.

Each operator has its own module and works on DataFrames. `jobs` applies them to a directory of tables.
"""
