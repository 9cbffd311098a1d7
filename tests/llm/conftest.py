import pytest

from reviewtide.llm import census


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Lower the minimum block size so a tiny corpus is split into blocks like a large one."""
    monkeypatch.setattr(census, "SMALLEST_BLOCK_BYTES", 16 * 1024)
