"""Readers for exports, uploaded files and settings tables."""
