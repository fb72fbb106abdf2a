"""Operators that clean, pack and shard text for training language models."""
