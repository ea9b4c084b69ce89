"""Standard sales reports and summary views for SQL users."""
