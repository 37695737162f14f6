"""Operators that prepare text corpora for language-model training.

Each module holds one operator, from DataFrames to DataFrames, over tables of
documents (``doc_id``, ``text``, ``lang``, ``source``) or web pages
(``page_id``, ``url``, ``html``); ``queries`` applies them to whole tables.
"""
