"""Prepare text corpora for language-model training: filter, deduplicate, redact, mix and pack."""
