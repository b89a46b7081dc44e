"""Declared schemas and readers for landed tables and logs."""
