"""Warehouse dimension and fact tables, their load jobs, and reports."""
