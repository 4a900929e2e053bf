"""Models of user behaviour, trained on archived click events."""
