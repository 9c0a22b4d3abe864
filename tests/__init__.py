"""Tests for the flightlake library."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
