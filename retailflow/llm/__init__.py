"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages); ``queries``
applies them to whole tables.  Nothing outside this subpackage imports it.
"""
