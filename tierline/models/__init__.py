"""Models trained on the platform's data. Each is stored as a small, human-readable table."""
