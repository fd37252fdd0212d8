"""Record linkage: fuzzy matching of keys and records that refer to the same person."""
