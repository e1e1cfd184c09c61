"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents or pages; the
``jobs`` module runs them over a folder of tables.
"""
