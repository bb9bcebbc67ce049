"""Readers and writers for exports, topics and lake tables."""
