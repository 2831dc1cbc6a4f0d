"""Notifications generated from alert reports, plus alert noise and incident analysis."""
