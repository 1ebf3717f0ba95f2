"""Weather cleaning and crop cycle enrichment."""
