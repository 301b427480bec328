"""Storage for job tables, checkpoints and intermediate results."""
