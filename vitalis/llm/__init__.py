"""Operators that prepare a text corpus for model training: language and
quality classification, licence recognition, near-duplicate detection,
fingerprints, mixing, sharding, URL filtering and tokenization."""
