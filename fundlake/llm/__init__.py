"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs over the corpus tables (documents, pages, embeddings,
conversations, labels).
"""
