"""Reports on repositories, accounts and their activity, computed from silver rows or raw payloads."""
