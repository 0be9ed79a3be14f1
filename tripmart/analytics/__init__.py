"""Dashboard reports. Each pre-aggregates trips before ranking, comparing or joining to dimensions."""
