"""Warehouse models implemented as DataFrame transformations. None of them writes data."""
