"""Alert rule evaluation, tuning and diagnostics."""
