"""Models trained on the order facts."""
