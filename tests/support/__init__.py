"""Shared synthetic data, pure Python reference implementations and test helpers."""
