"""Operators for preparing language-model training text: deduplication, language
identification, scoring, decontamination, tokenization, personal data and vector search."""
