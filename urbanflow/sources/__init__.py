"""Readers with declared schemas and the writers for published layers."""
