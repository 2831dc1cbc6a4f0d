"""Decline models fitted to metered production."""
