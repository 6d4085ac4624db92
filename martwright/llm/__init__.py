"""Operators that turn crawled pages and raw documents into training data for language models.

All operators follow the same conventions. Null text is treated as empty, and text is never truncated. Operators that
add columns preserve all input rows and columns, except that output columns overwrite input columns of the same name.
Empty input produces an empty DataFrame with the usual schema. Results are independent of partitioning.

Nothing else in the library imports this package, and only this package requires the ``llm`` extra.
"""
