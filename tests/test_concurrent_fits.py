"""How many models are fitted side by side."""

from unittest.mock import Mock

import pytest

from sillon.models.yields import max_concurrent_fits


@pytest.mark.parametrize(
    ("heap_megabytes", "expected"), [(100, 1), (750, 5), (1024, 8)]
)
def test_all_five_folds_are_fitted_at_once_unless_the_heap_is_tiny(
    heap_megabytes, expected
):
    session = Mock()
    session._jvm.java.lang.Runtime.getRuntime().maxMemory.return_value = (
        heap_megabytes * 2**20
    )
    assert max_concurrent_fits(session) == expected
