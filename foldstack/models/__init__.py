"""Distributed model fitting: boosted trees, least squares and logistic stacking."""
