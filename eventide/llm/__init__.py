"""Operators that turn a corpus of documents into training data: cleaning, deduplication, scanning, mixing, packing and search."""
