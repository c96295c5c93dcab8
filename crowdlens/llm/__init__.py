"""Operators for preparing language-model training text, all built on Spark."""
