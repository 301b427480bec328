"""Text corpus preparation for language-model training: filtering, deduplication, mixing, search and output formats.

Operators take DataFrames and the names of the columns to use. Operators that add columns overwrite any input column
of the same name and pass the rest through unchanged. Nothing else in the library depends on this package.
"""
