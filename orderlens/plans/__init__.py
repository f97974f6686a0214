"""Whole jobs: read, compute, write, resume."""
