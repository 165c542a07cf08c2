"""Analytical queries over the published items: searches, revisits, coincidences, coverage and volume."""
