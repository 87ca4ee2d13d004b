"""Column-level building blocks: payload decoding, JSON kinds, document ids."""
