"""Fitting, validating and evaluating the sentiment classifiers with MLlib."""
