"""Readers and writers for input tables, CSV exports, saved patterns and streaming tables."""
