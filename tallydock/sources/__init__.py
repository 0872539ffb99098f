"""Readers for CSV objects, data files, catalog tables and key-value items."""
