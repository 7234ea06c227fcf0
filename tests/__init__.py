"""Tests for the gaugecast library."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
