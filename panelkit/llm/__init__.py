"""Preparation of language-model training data on Spark.

Each module holds one operation over a corpus table: near-duplicate groups,
nearest neighbours, source mixing, licence and secret scans, fingerprints, web
archives, byte-pair encoding, chat formatting, toxicity scores, sequence packing, filter
audits and whitened embeddings.  ``queries``
applies them to the tables of a folder.
"""
