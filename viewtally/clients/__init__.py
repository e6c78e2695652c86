"""Device-to-client mapping and event enrichment."""
