"""Reusable DataFrame transformations for the warehouse and its reports."""
