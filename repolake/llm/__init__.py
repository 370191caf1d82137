"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over a DataFrame of documents
(``doc_id``, ``text`` and, where needed, ``source``, ``lang``); ``queries`` applies them to
the tables of a data folder. Nothing outside this subpackage imports it.
"""
