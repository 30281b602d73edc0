"""Warehouse builders, reports and checks, and the named jobs that run them."""
