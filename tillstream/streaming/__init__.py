"""Restartable Structured Streaming jobs. Each stores its tables and checkpoints under one root folder."""
