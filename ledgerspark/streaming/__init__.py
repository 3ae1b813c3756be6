"""Structured Streaming over arriving drop files."""
