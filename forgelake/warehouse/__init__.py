"""Serving layer: gold data exposed as SQL tables, with predefined queries for applications."""
