"""Test helpers for building synthetic source tables and comparing results."""
