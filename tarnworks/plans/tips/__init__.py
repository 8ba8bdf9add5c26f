"""Tip prediction: feature exploration, training data, regression and model diagnostics."""
