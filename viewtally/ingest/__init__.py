"""Decode raw messages into typed events and store them."""
