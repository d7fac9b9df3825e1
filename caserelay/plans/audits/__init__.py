"""Audits of delivery completeness and of changes missed by cursor-based polling."""
