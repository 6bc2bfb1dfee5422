"""Readers for stored tables, catalogue listings and landed files."""
