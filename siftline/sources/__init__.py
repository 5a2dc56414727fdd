"""Readers for database tables and files."""
