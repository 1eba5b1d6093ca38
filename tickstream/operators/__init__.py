"""DataFrame -> DataFrame operators. Each works on batch and, where stated, streaming input."""
