"""Ingestion of CSV deliveries into the store tables: parse, validate, assign keys and write."""
