"""Test suite for casewright."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
