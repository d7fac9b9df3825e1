"""Receiver pipelines that validate, parse and store the envelopes posted by sites."""
