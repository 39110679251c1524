"""Declared schemas, collection readers and writers (CSV seeds, raw lake, tables)."""
