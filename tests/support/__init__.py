"""Helpers for building test input and reading job output."""
