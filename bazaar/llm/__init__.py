"""Operations of a large-scale training-data pipeline: deduplication, tokenising, filtering and search."""
