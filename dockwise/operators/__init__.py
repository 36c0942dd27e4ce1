"""Operators: pure DataFrame -> DataFrame functions over the raw tables."""
