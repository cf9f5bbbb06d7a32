"""Readers of the landed tables, payload decoders and extractors, and the CSV sink."""
