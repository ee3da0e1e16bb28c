"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents ``(doc_id, text,
...)``; ``queries`` applies them to the tables of a folder and
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
