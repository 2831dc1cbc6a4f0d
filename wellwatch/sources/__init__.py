"""Readers for raw input tables and writers for job output tables."""
