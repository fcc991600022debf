"""Training-data preparation: filtering, deduplication, scanning, mixing, packing and vector search."""
