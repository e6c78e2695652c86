"""Per-channel audience metrics: device counts, ratings, reach and their estimates."""
