"""Operators: functions that transform DataFrames into DataFrames or DataFrame-backed models."""
