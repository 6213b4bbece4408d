"""Operators that prepare text, pages, chats and vectors for training language models.

Each module holds one operator over DataFrames and a query of (spark, table folder) that
applies it to a whole table.  Nothing outside this subpackage imports it.
"""
