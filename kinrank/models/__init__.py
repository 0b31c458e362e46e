"""Models trained on the occurrence records."""
