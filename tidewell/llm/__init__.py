"""Training-data preparation: tokenising, packing, filtering, sharding and
near-duplicate removal of large text and vector tables."""
