"""Window, join and graph operations that handle data skew."""
