"""Vector search over tables of precomputed embeddings."""
