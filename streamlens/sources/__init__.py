"""Readers for landed tables, files, JSON feeds and topics."""
