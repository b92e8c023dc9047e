"""Event ingestion: selecting, fetching, validating and parsing archives."""
