"""Catalog, price history and pending requests derived from stored vehicle price API responses."""
