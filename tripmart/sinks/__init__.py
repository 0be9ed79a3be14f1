"""Warehouse tables, views and write strategies."""
