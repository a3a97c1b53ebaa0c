"""Fit, save, load and apply random forests."""
