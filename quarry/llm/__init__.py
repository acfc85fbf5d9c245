"""Training-data operators: deduplication, mixing, scoring, search, extraction and tokenising."""
