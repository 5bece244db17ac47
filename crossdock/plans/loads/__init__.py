"""Validate host files and load them into typed tables according to the manifest."""
