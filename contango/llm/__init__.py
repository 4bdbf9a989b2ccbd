"""Operators for preparing text corpora as language-model training data.

Filters (quality rules, quality classifier, toxicity, secrets), duplicate
detection (texts and embeddings), and tokenization jobs (encoding, packing,
length statistics, language-model scoring).  The rest of the library does not
depend on this subpackage.
"""
