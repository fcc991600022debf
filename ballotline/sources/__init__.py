"""Readers for stored tables, landed topic records and profile documents."""
