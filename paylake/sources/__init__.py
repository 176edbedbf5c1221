"""Readers for the raw exports and their declared schemas."""
