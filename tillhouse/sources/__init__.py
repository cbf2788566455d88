"""Data sources and sinks: extracts, published folders and relational databases."""
