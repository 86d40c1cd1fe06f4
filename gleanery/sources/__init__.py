"""Readers and writers for input tables, CSV, directory trees, archives and the output warehouse."""
