"""Readers for landing folders and stored feeds, and utilities for replaying a stored feed."""
