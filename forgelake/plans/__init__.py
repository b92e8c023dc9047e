"""Batch jobs that load, maintain and repair the lake's layers: raw, bronze, silver and gold."""
