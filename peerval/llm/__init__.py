"""Training-data operators: text extraction, deduplication, filtering and tokenisation of document corpora."""
