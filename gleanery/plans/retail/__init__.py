"""Wholesale order analytics: market basket analysis, product roles and outlet revenue against target."""
