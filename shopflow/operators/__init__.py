"""DataFrame -> DataFrame operators. Each works on batch and streaming inputs unless noted."""
