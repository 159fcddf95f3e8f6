import pytest

from tripclock.llm import linking


@pytest.fixture(params=["small", "large"])
def scale(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run once with defaults and once forcing the large-input code paths: multiple tasks, pivot rounds and tiles."""
    if request.param == "large":
        overrides = {
            "ROWS_PER_TASK": 40,
            "TILE_ROWS": 3,
            "TILE_COLUMNS": 5,
            "COMPARISONS_PER_KEY": 0,
        }
        for name, value in overrides.items():
            monkeypatch.setattr(linking, name, value)
