"""Bounded-size sketches and sampling for queries that are too expensive to compute exactly."""
