"""File validation, schema inference and date format detection for raw deliveries."""
