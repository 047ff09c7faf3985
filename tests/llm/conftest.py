from __future__ import annotations

import pytest

from tellerlake.llm.jobs import default_piece_model
from tellerlake.llm.piece_model import PieceModel
from tellerlake.llm.pieces import load_model


@pytest.fixture(scope="session")
def piece_model(spark) -> PieceModel:
    return load_model(spark, default_piece_model())


@pytest.fixture(scope="session")
def small_corpus(test_data) -> str:
    return str(test_data / "sf0.01")
