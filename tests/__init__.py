"""Test suite for macroloom."""
