"""Column-level functions: schemas, JSON decoding and encoding, text parsing."""
