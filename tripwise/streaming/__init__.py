"""Structured Streaming versions of the trip jobs: the batch rules applied to landed files as they
arrive, with progress kept in checkpoints so a restarted job neither loses nor repeats rows."""
