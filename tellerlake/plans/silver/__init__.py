"""Silver layer: typed, validated and masked rows, deduplicated, upserted or versioned by key."""
