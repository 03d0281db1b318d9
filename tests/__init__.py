"""Tests for the reelward library."""

import pytest

pytest.register_assert_rewrite("tests.support")
