"""Domain-agnostic DataFrame operators that preserve parallelism under key skew."""
