"""Structured Streaming jobs over raw order lines that resume from their checkpoints."""
