"""Consent enforcement and anonymization for sensitive records about survivors of violence."""
