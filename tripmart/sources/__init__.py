"""Readers for trip tables, single files and monthly source files."""
