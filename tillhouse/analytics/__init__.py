"""Sales, product, customer, order and data quality analyses beyond the standard reports."""
