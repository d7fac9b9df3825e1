"""Downstream statistics that the two feeds are built to support."""
