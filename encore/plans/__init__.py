"""Composed jobs: whole runs that chain operators and write their tables."""
