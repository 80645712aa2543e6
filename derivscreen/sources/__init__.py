"""Readers of landed feed tables, holiday lists and stored history."""
