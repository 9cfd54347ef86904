"""Operators that turn raw web text into training data for language models.

Each module holds one operator over DataFrames of documents or pages;
``jobs`` runs them over a data folder.  ``corpus_pipeline`` at the top of the
repository chains five of them.
"""
