"""Warehouse build jobs and the analytic questions asked of it."""
