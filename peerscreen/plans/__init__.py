"""Screens, screen specs and full screening runs."""
