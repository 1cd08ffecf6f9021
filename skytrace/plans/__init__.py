"""End-to-end jobs over a data folder holding the landed tables."""
