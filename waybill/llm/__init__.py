"""Corpus preparation for language models: scoring, filtering, de-duplication, encoding.

Each module holds one operator with a general interface, and the query that
applies it to a folder of tables. Text is always read whole; per-row Python is
Arrow-batched numpy, and Spark partitions, groups and joins the work.
"""
