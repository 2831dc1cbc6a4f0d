"""The service dashboard, computed for all deployments at once, and container capacity reports."""
