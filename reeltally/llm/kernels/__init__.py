"""NumPy kernels that operate on a single text block, shard or bounded sample."""
