"""Preparation of language-model training data: near-duplicates, mixing, formatting, scans,
scoring, language identification, packing, vector search and URL rules, as Spark jobs."""
