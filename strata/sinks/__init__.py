"""Catalog helpers, table writers, replacement of stored rows by a catalog change, and tables kept in loads."""
