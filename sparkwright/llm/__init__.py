"""Operators for preparing text corpora: filters, duplicate removal, fingerprints, token ids, packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``; other
columns are ignored unless the operator says that it keeps them.
"""
