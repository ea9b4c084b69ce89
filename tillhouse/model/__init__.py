"""Schema definitions for the shop's source tables and the warehouse."""
