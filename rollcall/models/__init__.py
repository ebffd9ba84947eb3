"""Models trained on the user data."""
