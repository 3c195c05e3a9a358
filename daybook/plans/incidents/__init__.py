"""Security incident counts by day, system and type."""
