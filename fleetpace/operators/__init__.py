"""Reusable DataFrame transformations. They accept data spanning any number of days and do not write tables."""
