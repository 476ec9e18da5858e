"""Test data, brute-force reference models and result comparison helpers."""
