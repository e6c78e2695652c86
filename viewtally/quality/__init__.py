"""Data quality checks for the logs and the set-top boxes that produce them."""
