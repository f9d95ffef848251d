"""SentencePiece encoding and decoding of whole texts.

Texts are split into vocabulary pieces by the unigram rule: of all ways to write a
text with pieces, take the one with the largest sum of log scores (Viterbi).
Blanks are written as the marker U+2581, one marker is put before the text, and
characters without a piece become one byte piece per UTF-8 byte, so decoding gives
the text back exactly (but for a marker that was in the text itself: it reads as a
blank).

No piece has a marker after another character, so every best path breaks before
each marked word.  Tasks therefore split distinct words only, many at a time:
all starting points of all new words walk the double-array trie of pieces
together, then the best path grows one byte position at a time.

Null and empty texts have no pieces.  Between equal scores the longer last piece
wins.
"""

from __future__ import annotations

import functools
import math
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.sources.tables import read_table
from icebed.workspace import limit_batches

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Distinct words whose pieces a task remembers before it starts afresh.
REMEMBERED = 300_000
#: How much lower than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class Trie(NamedTuple):
    """Double array: the child of node s for byte c is base[s] + c, if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at the node, or -1


def build_trie(pieces: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for piece, number in pieces.items():
        node = 0
        for c in piece:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][c]
        ids[node] = number
    size, span = len(children) * 2 + 8192, 2048
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0], used = False, 1
    tried: dict[int, int] = {}  # below this offset, sets of so many children found no room
    todo = [(0, 0)]  # (node, its place in the arrays)
    while todo:
        node, place = todo.pop()
        piece[place] = ids[node]
        if not children[node]:
            continue
        codes = sorted(children[node])
        start = tried.get(len(codes), 1)
        while True:  # the first offset at which all children find room
            if start + span + 256 > len(free):
                more = len(free)
                base, check = np.append(base, np.zeros(more, np.int32)), np.append(check, np.full(more, -1, np.int32))
                piece, free = np.append(piece, np.full(more, -1, np.int32)), np.append(free, np.ones(more, bool))
            fits = free[start + codes[0]:start + codes[0] + span].copy()
            for c in codes[1:]:
                fits &= free[start + c:start + c + span]
            if fits.any():
                start += int(fits.argmax())
                break
            start += span
        tried[len(codes)] = start
        base[place] = start
        for c in codes:
            free[start + c], check[start + c] = False, place
            todo.append((children[node][c], start + c))
        used = max(used, start + 256)
    return Trie(base[:used + 256], check[:used + 256], piece[:used + 256])


class Vocabulary(NamedTuple):
    trie: Trie
    scores: np.ndarray  # log score of each id
    texts: list[bytes]  # what each id decodes to, blanks for markers
    byte_ids: np.ndarray  # id of each byte piece


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.  A file that ranks its pieces (whole
    numbers) instead of scoring them gets log scores by Zipf's law: a piece is as likely as 1 / rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in range(n)])
    if (scores[plain] == np.round(scores[plain])).all():
        order = np.arange(1, len(plain) + 1)
        scores[plain] = -np.log(order) - math.log((1 / order).sum())
    names = [model.id_to_piece(i) for i in range(n)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    texts = [names[i].replace(MARK, " ").encode() for i in range(n)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    for i in range(n):
        if model.is_control(i):
            texts[i] = b""
    return Vocabulary(build_trie({names[i].encode(): i for i in plain}), scores, texts, byte_ids)


def best_pieces(words: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """Piece ids of each word along its best path."""
    if not words:
        return []
    trie, scores = vocabulary.trie, vocabulary.scores
    raw = [w.encode() for w in words]
    sizes = np.array([len(w) for w in raw])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(raw) + b"\0", np.uint8).astype(np.int32)
    limit = np.repeat(ends, sizes)
    offset = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    # Every character start walks the trie; those without a further child drop out.
    lead = (data[:-1] & 0xC0) != 0x80
    start = np.flatnonzero(lead)
    width = np.diff(np.append(start, ends[-1]))
    begin, node, found, depth = start, np.zeros(len(start), np.int32), [], 0
    while len(begin):
        inside = begin + depth < limit[begin]
        begin, node = begin[inside], node[inside]
        step = trie.base[node] + data[begin + depth]
        ok = trie.check[step] == node
        begin, node, depth = begin[ok], step[ok], depth + 1
        hit = trie.piece[node] >= 0
        found.append((begin[hit], np.full(int(hit.sum()), depth), trie.piece[node[hit]]))
    begin, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    one = np.zeros(ends[-1] + 1, np.int64)
    one[start] = width
    single = np.zeros(ends[-1] + 1, bool)
    single[begin[length == one[begin]]] = True
    lone = start[~single[start]]  # characters without a piece of their own
    begin, length = np.append(begin, lone), np.append(length, one[lone])
    score = np.append(scores[piece], np.full(len(lone), scores[piece].min() if len(piece) else 0.0))
    score[len(piece):] = vocabulary.scores[vocabulary.trie.piece[vocabulary.trie.piece >= 0]].min() - UNKNOWN_PENALTY
    piece = np.append(piece, np.full(len(lone), -1))
    order = np.argsort(offset[begin], kind="stable")
    begin, length, score, piece = begin[order], length[order], score[order], piece[order]
    # Paths end at byte positions; word k keeps its own end at position ends[k] + k.
    shift = np.repeat(np.arange(len(words)), sizes)
    source = begin + shift[begin]
    target = source + length
    best = np.full(ends[-1] + len(words), -np.inf)
    best[ends - sizes + np.arange(len(words))] = 0.0
    came, by = np.zeros((2, len(best)), np.int64)
    cuts = np.searchsorted(offset[begin], np.arange(sizes.max() + 1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a == b:
            continue
        to, total = target[a:b], best[source[a:b]] + score[a:b]
        better = total > best[to]
        to = to[better]
        best[to], came[to], by[to] = total[better], source[a:b][better], piece[a:b][better]
    came, by, out = came.tolist(), by.tolist(), []
    byte_ids = vocabulary.byte_ids.tolist()
    for k, (word, end) in enumerate(zip(raw, ends.tolist(), strict=True)):
        at, first, ids = end + k, end - len(word) + k, []
        while at > first:
            before = came[at]
            if by[at] >= 0:
                ids.append(by[at])
            else:
                ids.extend(byte_ids[c] for c in reversed(word[before - first:at - first]))
            at = before
        out.append(ids[::-1])
    return out


class Encoder:
    """Encodes texts and remembers the pieces of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, list[int]] = {}

    def __call__(self, texts: list[str | None]) -> list[list[int]]:
        split = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        if len(self.known) > REMEMBERED:
            self.known = {}
            new = list({w for words in split for w in words})
        self.known.update(zip(new, best_pieces(new, self.vocabulary), strict=True))
        return [[i for w in words for i in self.known[w]] for words in split]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that the pieces spell; bytes that are not UTF-8 read as U+FFFD."""
    return b"".join([vocabulary.texts[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def _groups(texts: list[str | None], size: int = 1 << 18):
    """Slices of consecutive texts with about ``size`` characters each."""
    first = total = 0
    for k, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield texts[first:k + 1]
            first, total = k + 1, 0
    yield texts[first:]


def encode_texts(rows: DataFrame, model_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` with pieces (ids) and exact: whether decoding them gives the text again."""
    sent = rows.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def encode(batches):
        encoder = Encoder(sent.value)
        for batch in batches:
            first = 0
            for texts in _groups(batch.column(len(keep)).to_pylist()):
                if texts:
                    ids = encoder(texts)
                    same = [decode(i, encoder.vocabulary) == (t or "") for i, t in zip(ids, texts, strict=True)]
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(first, len(texts)) for c in batch.columns[:len(keep)]), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same)],
                        names=[*keep, "pieces", "exact"])
                    first += len(texts)

    limit_batches(rows.sparkSession)
    kept = "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keep)
    return rows.select(*keep, text).mapInArrow(encode, f"{kept}pieces array<int>, exact boolean")


def encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, checked by decoding them.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (encode_texts(read_table(spark, folder, "documents"), path, ["doc_id"])
            .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "exact", "pieces"))
