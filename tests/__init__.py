"""Tests for the crossdock library."""
