"""Ratings dataset preparation: numeric id mappings, joins and splits."""
