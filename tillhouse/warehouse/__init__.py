"""Building and maintaining the warehouse's dimension and fact tables."""
