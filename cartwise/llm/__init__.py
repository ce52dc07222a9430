"""Text preparation for language-model training: deduplication, filtering, mixing, tokenising."""
