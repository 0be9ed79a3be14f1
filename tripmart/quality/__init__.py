"""Data quality checks, quarantine, reconciliation and profiling for the trip tables."""
