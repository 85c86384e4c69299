"""Operators that prepare large text collections for language-model training:
contamination checks, deduplication, web archives, main-text extraction, language
identification, vector search and sequence packing."""
