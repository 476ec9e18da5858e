"""Readers and writers for log files, ratings files, stored tables and saved models."""
