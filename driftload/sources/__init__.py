"""Readers for message feeds and stored datasets."""
