"""Readers for the input tables and stored chunk folders."""
