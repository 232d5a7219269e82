"""Read input tables and folders, and publish results."""
