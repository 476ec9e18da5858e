"""Restartable batch jobs that compose operators and persist their results."""
