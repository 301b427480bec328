"""Helpers for simulating a crash by modifying a job's checkpoints."""

from pathlib import Path


def drop_last_commit(root: str) -> None:
    """Delete each query's latest commit from a stopped job, simulating a crash between batch write and commit."""
    commit_dirs = list(Path(root).glob("_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
