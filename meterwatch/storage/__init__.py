"""Storage layer: the shared working directory, published outputs, versioned runs and keyed tables."""
