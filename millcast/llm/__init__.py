"""Text corpus preprocessing for language model training. Nothing else in millcast depends on this package.

Per-document operators are column functions: results are independent of other columns, duplicate rows get identical
results, and empty input produces empty output. Cross-document operators take a DataFrame with ``doc_id`` and ``text``
columns and ignore all other columns, regardless of their names.
"""
