"""Readers for the input tables and validated loaders for saved tables."""
