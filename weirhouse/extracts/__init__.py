"""Moving operational tables between databases and the lake."""
