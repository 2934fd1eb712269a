"""Raw data cleaning: type casting, fact table validation and identity deduplication."""
