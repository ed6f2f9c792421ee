"""Domain-agnostic DataFrame operators and ML stages."""
