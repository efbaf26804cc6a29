"""Reusable DataFrame transformations.

Operators do not read or write tables of their own. Unless documented otherwise, they expect
channels without NaN or infinite values, as returned by ``readings.nullify_non_finite``.
"""
