"""Domain-independent DataFrame operators, designed to stay parallel under data skew."""
