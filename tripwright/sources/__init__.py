"""Readers for the landing-zone tables and raw trip files."""
