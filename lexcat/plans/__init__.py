"""Composed jobs: consolidation, publishing, harvest and refresh."""
