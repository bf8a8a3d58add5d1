"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the columns it needs,
so extra columns cannot cause name collisions or affect results. Nothing else in Kerbline depends on this package.
"""
