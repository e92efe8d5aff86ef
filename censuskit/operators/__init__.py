"""Reusable DataFrame -> DataFrame building blocks (comparison, profiles, trends, checks)."""
