"""Readers for the order system's extracts and table storage on shared file systems."""
