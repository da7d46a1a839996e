"""Text preprocessing for language-model training: filter, deduplicate, score, count and pack.

Each operator takes DataFrames and column names, and :mod:`tabwright.llm.jobs` applies the operators
to a directory of tables. Nothing else in the library depends on this package.

Unless documented otherwise, null text is treated as empty and input text is never truncated.
Operators that add columns preserve every row and overwrite input columns with the same names. The
other operators read only the specified columns, so additional columns may have any name.
"""
