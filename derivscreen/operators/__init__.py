"""Relational building blocks of the screen, its history and its audits."""
