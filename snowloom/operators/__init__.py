"""Domain-agnostic DataFrame transformations that tolerate arbitrary key skew."""
