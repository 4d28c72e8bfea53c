"""Analyses of the user-place visit graph."""
