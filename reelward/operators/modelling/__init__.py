"""Feature encoding, feature selection, regression and model validation."""
