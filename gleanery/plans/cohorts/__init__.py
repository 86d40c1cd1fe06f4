"""Exploratory statistics on customers, orders and line items: rates, rankings and comparisons."""
