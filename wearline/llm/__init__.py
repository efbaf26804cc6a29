"""Text corpus preparation for language-model training: filter, deduplicate, mix, shard, encode.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input columns,
and an output column overwrites an input column of the same name. ``jobs`` applies them to a
directory of tables. Nothing outside this package depends on it.
"""
