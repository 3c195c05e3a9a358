"""Transport delays in minutes, by day, corridor and type."""
