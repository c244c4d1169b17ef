"""Domain-agnostic DataFrame operators designed to handle heavy data skew."""
