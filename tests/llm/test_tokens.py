"""Token ids, files and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import byte_codec, packing, token_files
from ledgerflow.llm.storage import stored

#: Made-up texts with odd spacing, apostrophes, marks, several scripts and a special token's name.
ODD = ["plain words, with. stops\nand lines", None, "", " ", "  two  spaces \n\n end ", "it's o'clock 'song' don't WON'T", "a²b 1/2 x_y !?!?",
       "é été Über Straße ΣΑΣ İstanbul", "中文 字。 한국어", "<|endoftext|> \x1c\x1dfoo", "word " * 3000, "same", "same"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_hold_the_library_ids(documents, tokenizer_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = packing.cut_documents(documents(ODD), path, capacity=64).sort("doc_id", "piece").collect()
    for k, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == k]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2], text
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]


def test_byte_codec_equals_merging_by_rank(documents, tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=byte_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_codec.encode_documents(documents(ODD), path, with_decoded=True).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_plan_uses_every_piece_once_and_fills_gaps():
    rng = np.random.default_rng(3)
    for _ in range(20):
        histogram = {int(n): int(c) for n, c in zip(rng.integers(1, 65, 12), rng.integers(1, 30, 12))}
        plan = packing.plan_packing(histogram, 64)
        used: dict[int, int] = {}
        for filling in plan:
            assert sum(filling.lengths) <= 64
            for n in filling.lengths:
                used[n] = used.get(n, 0) + filling.count
        assert used == histogram
    exact = packing.plan_packing({40: 3, 24: 3, 30: 2, 20: 2, 14: 2, 50: 1, 7: 2}, 64)
    assert sum(f.count for f in exact) == 6 and all(sum(f.lengths) == 64 for f in exact)


def test_packed_sequences_are_gapless(documents, tokenizer_dir):
    pieces = stored(packing.cut_documents(documents(ODD * 5), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), capacity=128), "pieces")
    layout = stored(packing.assign_sequences(pieces.drop("ids"), capacity=128), "layout")
    assert layout.count() == pieces.count()
    for row in layout.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("parts")).collect():
        ends = [0, *np.cumsum([p.length for p in row.parts]).tolist()]
        assert [p.offset for p in row.parts] == ends[:-1] and ends[-1] <= 128
    whole = packing.packed_sequences(pieces, layout).agg(F.sum(F.length("ids"))).first()[0]
    assert whole == 4 * pieces.agg(F.sum("length")).first()[0]


def test_token_files_round_trip_and_read_single_frames(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = documents(ODD).unionByName(documents(["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    index = token_files.write_token_files(docs, path, frame_bytes=256)
    rows = token_files.read_token_files(index).sort(F.col("doc_id").asc_nulls_first()).collect()
    assert [r.doc_id for r in rows] == [None, *range(len(ODD))]
    assert [r.start for r in rows] == [sum(len(r.ids) // 4 for r in rows[:k]) for k in range(len(rows))]
    some = token_files.read_token_files(token_files.with_frame_starts(index).filter("last_id >= 10"))
    assert {r.doc_id: r.start for r in some.collect()}.items() <= {r.doc_id: r.start for r in rows}.items()
    assert token_files.read_document(index, 7).collect() == [rows[8]] and token_files.read_document(index, 99).count() == 0
    assert token_files.write_token_files(docs.limit(0), path).count() == 0


def test_a_damaged_frame_is_noticed(tmp_path):
    system, path = pyarrow.fs.FileSystem.from_uri(f"file://{tmp_path}/frames.zst")
    writer = token_files.SeekableWriter(system.open_output_stream(path, compression=None))
    contents = [bytes([k]) * 1000 for k in range(3)]
    for content in contents:
        writer.write(content)
    writer.close()
    assert [token_files.SeekableReader(system.open_input_file(path)).frame(k) for k in (2, 0, 1)] == [contents[k] for k in (2, 0, 1)]
    data = bytearray((tmp_path / "frames.zst").read_bytes())
    data[12] ^= 0xFF  # deliberately corrupted
    (tmp_path / "frames.zst").write_bytes(data)
    with pytest.raises(Exception):
        token_files.SeekableReader(system.open_input_file(path)).frame(0)
