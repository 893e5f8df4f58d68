"""Column functions: instants, keys and word masking."""
