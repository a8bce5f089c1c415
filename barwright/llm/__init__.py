"""Preparation of text corpora for language-model training.

Each module holds one operator over documents, pages or transcripts; the jobs
that apply them to stored tables are in ``jobs``.  Nothing else in the library
imports this subpackage.
"""
