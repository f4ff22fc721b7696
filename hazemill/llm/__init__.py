"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take DataFrames of documents (`doc_id`, `text`) or web pages (`page_id`, `url`, `html`) with
integer ids. They read only their documented columns, so extra columns cannot cause name collisions.
Null text is treated as empty, and long texts are never truncated. Most operators
scan their input more than once, so prefer passing a materialized table.
"""
