"""Training-data preparation: deduplication, scoring, scanning, tokenising, packing and archiving of text."""
