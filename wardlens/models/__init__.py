"""Fitting, tuning, saving, scoring and explaining classifiers."""
