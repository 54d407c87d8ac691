"""Operators that prepare text for training language models.

Each module holds one operator on a documents table (``doc_id``, ``text`` and
any other columns) and the job that applies it to a folder of tables.
"""
