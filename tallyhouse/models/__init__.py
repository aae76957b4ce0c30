"""Models trained on order history, excluding data after the batch date to prevent leakage."""
