"""Vectorized kernels that process one block of entities and the lists it reads."""
