"""Duplicates, corrections and version history for trips delivered more than once."""
