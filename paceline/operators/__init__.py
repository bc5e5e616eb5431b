"""Reusable table operators: validation, feed normalization, entry parsing, upserts, records."""
