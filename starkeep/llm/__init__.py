"""Preparing text corpora for language-model training: extraction, filtering,
near-copy removal, decontamination, tokenising, sharding and scoring."""
