"""Warehouse models: staging, marts, family analysis, reports and checks."""
