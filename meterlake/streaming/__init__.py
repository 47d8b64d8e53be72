"""Streaming jobs that process trip files as they land in an inbox and resume from checkpoints."""
