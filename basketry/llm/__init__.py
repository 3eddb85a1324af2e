"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id, text,
lang, source, n_chars``) or embeddings, plus ``queries`` with one report per
operator.  Nothing outside this subpackage depends on it.
"""
