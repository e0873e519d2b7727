"""Warehouse queries, reports and audits, implemented as DataFrame transformations."""
