"""The cleaned layer: typed, validated and deduplicated tables built from the raw layer."""
