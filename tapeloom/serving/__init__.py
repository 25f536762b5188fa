"""Serving layer: the dashboard, per-symbol views, and generated reports with their input context."""
