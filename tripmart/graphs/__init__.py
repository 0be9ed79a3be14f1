"""Graph analysis of trips between zones and affiliations between for-hire bases."""
