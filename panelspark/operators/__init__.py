"""Domain-free DataFrame operators; keys, categories and measures are arguments."""
