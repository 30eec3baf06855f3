"""Training-corpus operators: deduplication, language, privacy, tokenisation, packing and search."""
