"""Incremental maintenance of stored tables between full refreshes."""
