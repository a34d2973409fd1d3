"""Cleaning steps between ingestion and modelling: repair text, cast types, quarantine or reassemble malformed rows."""
