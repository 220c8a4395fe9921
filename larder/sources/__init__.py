"""Readers for the raw exports, the landed ticket feed and remote files."""
