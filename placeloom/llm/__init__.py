"""Preparing text corpora for language-model training: duplicates, toxicity,
languages, licences, web archives, tokens and packed sequences."""
