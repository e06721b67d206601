"""Reusable DataFrame transformations: cleaning, time series calculations, joins and upserts."""
