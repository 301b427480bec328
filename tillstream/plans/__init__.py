"""Batch analyses of the stored feeds. Each module pairs DataFrame logic with a named entry point."""
