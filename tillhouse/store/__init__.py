"""Shared transformations of the store tables: order totals, order status, the catalogue and historical snapshots."""
