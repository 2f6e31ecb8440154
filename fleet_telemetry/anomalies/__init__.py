"""Turbine anomaly detection, tracking and triage beyond the standard fleet comparison rule."""
