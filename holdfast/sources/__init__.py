"""Readers for tables, files and request bodies, and storage for job output."""
