"""Preparing text collections for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``):
quality scoring and rules, toxicity, exact and near duplicates, replacement of
personal data, and the tokenised outputs a trainer reads.  ``queries`` applies
them to the ``documents`` table of a table folder.
"""
