"""Declared schemas and readers and writers for raw and warehouse tables."""
