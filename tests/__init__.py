"""Tests for the tastelink library."""

import pytest

pytest.register_assert_rewrite("tests.support")
