"""Column-level building blocks: time handling, feature declarations, map packing and feed schemas."""
