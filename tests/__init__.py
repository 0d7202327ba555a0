"""Test suite for riskloom."""
