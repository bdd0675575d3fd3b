"""Batch jobs that run operators against a `Store`, along with their validation, audits and reports."""
