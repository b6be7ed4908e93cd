import pytest

from offercast.session import BROADCAST_ROWS


@pytest.fixture
def without_broadcasts(as_if_large, configure) -> None:
    """Force the large-corpus code paths: shuffle joins for all lookups, and graph contraction."""
    configure({BROADCAST_ROWS.key: "0"})
