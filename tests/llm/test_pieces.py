import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from icebed.llm.pieces import Encoder, decode, encode_texts, load_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    """The SentencePiece library's own unigram encoder with the same pieces and scores."""
    model = pb.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, load_vocabulary(path).scores, strict=True):
        if piece.type == pb.ModelProto.SentencePiece.NORMAL:
            piece.score = score
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


# Texts made up for the test: blanks, scripts, signs and characters without a piece.
def texts():
    rng = random.Random(5)
    alphabet = "abcdefgh  \n\té猫☃🦜ﬁ.,0123THE"
    odd = [None, "", " ", "   ", "a", " a  b ", "the quick brown fox", "🦜🦜 🦜", "x" * 3000, "word " * 2000, "\x00\x7f"]
    return odd + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 90))) for _ in range(400)]


def test_paths_score_as_high_as_the_library(path, library):
    vocabulary = load_vocabulary(path)
    same = 0
    for text, ids in zip(texts(), Encoder(vocabulary)(texts()), strict=True):
        want = library.encode(text or "")
        same += ids == want
        score = lambda x: sum(vocabulary.scores[i] for i in x if i not in set(vocabulary.byte_ids))
        assert score(ids) == pytest.approx(score(want), abs=1e-3) and decode(ids, vocabulary) == (text or "")
    assert same >= 0.98 * len(texts())  # equal but for ties within single precision


def test_table_round_trip(spark, table, path):
    rows = table("id long, text string, pieces int", [(i, t, 0) for i, t in enumerate(texts())])
    got = encode_texts(rows, path, ["id"]).collect()
    assert len(got) == len(texts()) and all(r.exact for r in got)
    assert encode_texts(rows.limit(0), path, ["id"]).count() == 0
    assert not encode_texts(table("id long, text string", [(1, "a▁b")]), path, ["id"]).first().exact
