"""Streaming controls: triggers, checkpoints, output modes and draining."""
