"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Each module holds one
operator; functions that take ``(spark, data_dir)`` apply it to the stored
tables, the others take DataFrames.
"""
