"""Readers of the raw inputs and the yearly table store."""
