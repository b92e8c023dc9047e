"""Tests for the library. All accounts, repositories and events are synthetic."""
