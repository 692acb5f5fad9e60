"""Models trained on account activity and quotes."""
