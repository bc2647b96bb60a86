"""Readers for input tables and sheets, and writers for results."""
