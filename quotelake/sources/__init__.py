"""Readers: landed tables, API response documents and the rates API source."""
