"""Data quality checks that assess the source data and identify what needs correcting."""
