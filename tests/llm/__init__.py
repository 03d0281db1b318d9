"""Tests for the corpus operators. All texts, pages and archives built here are synthetic."""
