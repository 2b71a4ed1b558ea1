"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with defaults, and with broadcasting of intermediate tables disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr("macroseries.operators.saved.MAX_BROADCAST_BYTES", -1)
