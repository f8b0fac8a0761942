"""Preparation of text corpora for training language models: deduplication,
quality and licence screening, personal data, sharding, tokens and packing.

Every operator takes a table of documents and names its id and text columns;
none of them needs ids to be unique or texts to be present."""
