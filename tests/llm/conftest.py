import pytest

from tiercraft.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcast joins, limit hot keys to two and lower the salting threshold to five rows."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(frames, "_HOT_KEYS", 2)
    monkeypatch.setattr(frames, "_SALT_ROWS", 5)
