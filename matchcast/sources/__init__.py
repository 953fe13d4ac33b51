"""Raw data readers and table storage."""
