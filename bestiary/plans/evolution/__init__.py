"""Evolution chains: hierarchies derived from the species' parent references."""
