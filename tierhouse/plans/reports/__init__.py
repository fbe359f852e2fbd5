"""Gold-layer reports built on the sales view."""
