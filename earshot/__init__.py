"""Earshot: music recommendations from listening logs, built on Spark DataFrames."""

__version__ = "0.1.0"
