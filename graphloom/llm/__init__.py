"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents.  ``corpus_jobs``
binds them to the tables in a folder.
"""
