"""Remaining useful life (RUL) regressors and their training, comparison and persistence."""
