"""Raw data cleaning: whitespace trimming, null markers, duration parsing and deduplication."""
