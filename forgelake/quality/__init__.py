"""Data quality audits for dropped rows, missing or late data, and source drift."""
