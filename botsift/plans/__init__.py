"""Batch jobs that chain operators and write their outputs, each step restartable."""
