"""Text corpus preprocessing for language model training.

Each module implements one operator from DataFrames to DataFrames or files, and ``jobs`` applies
them to the tables in a data directory. The rest of the library does not depend on this package.
"""
