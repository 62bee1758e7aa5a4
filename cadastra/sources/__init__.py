"""Readers for landed registry data."""
