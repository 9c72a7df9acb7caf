"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and the names of its ID and text columns, and returns a new DataFrame. Other columns
are not read, so their names cannot cause collisions. Null text is treated as empty, and text is never truncated.
"""
