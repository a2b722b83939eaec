"""Readers for the raw inputs and the warehouse's table layout."""
