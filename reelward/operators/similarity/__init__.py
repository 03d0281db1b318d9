"""Nearest-neighbour search over feature vectors."""
