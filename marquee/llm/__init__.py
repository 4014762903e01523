"""Operators that prepare text corpora for language-model training: sharding, duplicate
removal, search, packing, quality and toxicity scoring, and source mixing."""
