"""Corpus preparation: deduplication, filtering, scoring, encoding and sharding of documents.

Every operator takes a DataFrame of documents and returns a DataFrame. ``queries`` applies
each one to a folder of Parquet tables.
"""
