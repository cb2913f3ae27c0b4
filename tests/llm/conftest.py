import pytest

from roadpulse.llm.piece_models import PieceModel
from roadpulse.llm.pieces import PieceCodec
from roadpulse.llm.tables import PIECE_MODEL, tokenizer_file


@pytest.fixture(scope="session")
def codec():
    return PieceCodec(PieceModel.from_file(tokenizer_file(PIECE_MODEL)))
