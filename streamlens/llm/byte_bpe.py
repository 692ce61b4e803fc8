"""Byte-level BPE by a sentencepiece model built from the rank file.

The vocabulary is serialised as a sentencepiece BPE model: every byte is
written as one printable character, each piece scores the negative of its rank
(so the lowest rank merges first), and the normaliser changes nothing.  Texts
are cut into pre-tokens by the vocabulary's split pattern, each is encoded on
its own, and ids decode by the inverse table.  Nothing is trained.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

# The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as character 256 + b: printable, and none is special to sentencepiece.
SHIFT = {b: 256 + b for b in range(256)}
HELD_CHARS = 4_000_000


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 and rank on each line), in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [piece for _, piece in ranked]


def shown(data: bytes) -> str:
    return data.decode("latin-1").translate(SHIFT)


def bpe_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece model; piece ``i`` has id ``i + 1``, after the unknown piece it must have."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.pad_id = 0, -1, -1, -1
    model.trainer_spec.vocab_size = len(pieces) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=shown(piece), score=-rank)
    return model.SerializeToString()


class KnownTokens(dict[str, bytes]):
    """The ids of pre-tokens; one that is looked up for the first time is encoded and remembered."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.held = 0

    def __missing__(self, token: str) -> bytes:
        self.held += len(token)
        ids = self[token] = array("i", self.encode(shown(token.encode("utf-8")))).tobytes()
        return ids

    def forget(self) -> None:
        self.clear()
        self.held = 0


class Encoder:
    """Encodes texts; the ids of pre-tokens are remembered, up to a number of characters."""

    def __init__(self, model: bytes, pattern: str = PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.known = KnownTokens(model)

    def encode(self, text: str) -> np.ndarray:
        if self.known.held > HELD_CHARS:
            self.known.forget()
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), np.int32) - 1


def encode_column(text: str | Column, pieces: list[bytes], pattern: str = PATTERN) -> Column:
    """Token ids (array<int>) of a text column; a null text has none."""
    model = bpe_model(pieces)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model, pattern)
        for batch in batches:
            rows = [encoder.encode(text.as_py() or "") for text in batch]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32)))
    return run(text)


def decode_column(ids: str | Column, pieces: list[bytes]) -> Column:
    """The bytes (binary) that token ids stand for."""
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b"".join(map(pieces.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None
                            for row in batch], pa.binary())
    return run(ids)
