"""Preparation of text corpora for language-model training: de-duplication,
quality and language filters, tokens, mixing, scoring and fingerprints.

Every operator takes a DataFrame of documents (``doc_id`` and ``text``, more
columns allowed) and every job takes ``(spark, tables_dir)``.
"""
