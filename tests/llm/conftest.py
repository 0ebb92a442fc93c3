from __future__ import annotations

import pytest

from plaudit.llm import relations


@pytest.fixture
def no_broadcasts(monkeypatch, set_conf):
    """Disable broadcast joins so that every join uses the strategy it would use on a large corpus."""
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
