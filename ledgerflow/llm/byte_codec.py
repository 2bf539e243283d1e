"""Byte-level BPE encoding and decoding with a sentencepiece model.

A file of token ranks (base64 token, space, rank on each line) is turned into
a sentencepiece BPE model: every byte becomes one visible character, each piece
is scored by its negative rank, and the text is not normalised, so merging by
best score is merging by lowest rank.  Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import text_slices
from ledgerflow.llm.token_cache import PieceCache

#: How the vocabulary's authors split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character U+0100 + b: visible, and never split or folded.
_TO_CHARS = {b: 0x100 + b for b in range(256)}


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens in the order of their ranks, which must run from 0 without gaps."""
    pairs = [line.split() for line in content.splitlines() if line]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised model: piece i is token i, and an unknown piece that never occurs comes last."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_chars(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def _as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARS)


class ByteCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._split = regex.compile(pattern)
        self._whole = {t: i for i, t in enumerate(tokens)}
        self._cache = PieceCache(self._encode_piece)
        self._tokens = tokens

    def _encode_piece(self, piece: str) -> list[int]:
        ids: list[int] = []
        for match in self._split.findall(piece):
            data = match.encode()
            whole = self._whole.get(data)
            ids += self._processor.encode(_as_chars(data)) if whole is None else [whole]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        return self._cache.ids(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_CODECS: dict[str, ByteCodec] = {}


def _codec(file_name: str) -> ByteCodec:
    """The worker's codec, built once and kept while the worker lives."""
    if file_name not in _CODECS:
        with open(SparkFiles.get(file_name), "rb") as f:
            _CODECS[file_name] = ByteCodec(read_ranks(f.read()))
    return _CODECS[file_name]


def encode_documents(docs: DataFrame, ranks_path: str, with_decoded: bool = False) -> DataFrame:
    """Encode every whole text: ``doc_id, ids`` and, if asked for, ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes
    that the ids stand for.  A NULL or empty text has no ids.  Repeated rows
    are each encoded; other columns are ignored.  ``ranks_path`` is shipped to
    the executors with the job.
    """
    file_name = ship_file(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file_name)
        for batch in batches:
            for rows in text_slices(batch):
                ids = [codec.encode(t) if t else b"" for t in rows.column("text").to_pylist()]
                columns = {"doc_id": rows.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if with_decoded:
                    columns["decoded"] = pa.array([codec.decode(i) for i in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + (", decoded binary" if with_decoded else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
