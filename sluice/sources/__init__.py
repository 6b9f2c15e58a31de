"""Landed tables: declared schemas, reads, casts, page bodies and page checks."""
