"""Reusable DataFrame operators. All are domain-agnostic and handle skewed keys."""
