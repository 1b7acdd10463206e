"""Readers of the raw feeds and stores, always with declared schemas."""
