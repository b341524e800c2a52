"""Readers and writers for raw tables, delivered files, the landing zone and published tables."""
