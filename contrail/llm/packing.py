"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

For each sequence the longest piece left is taken, then a subset-sum search over the available
lengths finds the pieces that fill the rest best. The search works on how many pieces there are
of each length, never on the pieces: a combination is used as often as the counts allow, so the
plan has a few thousand rows however many documents there are. Spark numbers the pieces of each
length and looks up each one's place in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.ranking import number_within
from contrail.operators.lineage import cut_lineage

CAPACITY = 2048
END_OF_TEXT = "<|endoftext|>"
# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    markers = {END_OF_TEXT: len(merges)}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=markers)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, closed by id 0 and cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; the first piece takes what is left over and
    the others are full. A null text counts as empty, and the end-of-text marker is one
    token, the one after the vocabulary. Columns: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers). Equal rows of ``docs`` give equal
    pieces, which are packed each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4")
                ids = np.append(ids, np.uint32(0))
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fullest_combination(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, each used at most as often as ``counts`` has it, that fill ``room`` best.

    Bit ``n`` of a state says that some of the lengths so far add up to ``n``. Longer pieces come
    first, which leaves the short ones for later sequences.
    """
    state, states = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (state | state << length) & mask
            if grown == state:
                break
            states.append((length, state))
            state = grown
        if state >> room:
            break
    filled, chosen = state.bit_length() - 1, []
    for length, before in reversed(states):
        if not before >> filled & 1:
            chosen.append(length)
            filled -= length
    return chosen


def slack_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, for ``counts`` pieces of each length.

    Each row is a run of pieces of one length: ``length``, ``first`` (number of the first piece),
    ``each`` (pieces per sequence), ``sequence`` (the first one) and ``offset`` in a sequence.
    """
    left, used, sequence, runs = dict(counts), dict.fromkeys(counts, 0), 0, []
    for longest in sorted(counts, reverse=True):
        while left.get(longest):
            left[longest] -= 1
            chosen = [longest, *fullest_combination({n: c for n, c in left.items() if c}, capacity - longest)]
            left[longest] += 1
            each = {n: chosen.count(n) for n in chosen}
            times = min(left[n] // m for n, m in each.items())
            offset = 0
            for length, m in each.items():
                runs.append((length, used[length], m, sequence, offset))
                offset += m * length
                used[length] += m * times
                left[length] -= m * times
            sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling as few sequences as it can.

    ``pieces`` has ``length`` (1 to ``capacity``) besides other columns, and is read several times,
    so pass a stored frame. The driver sees one count per length, at most ``capacity`` of them.
    An empty table gives an empty result.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = slack_plan(counts, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A piece belongs to the last run of its length that starts at or before its number.
        length, first, each, sequence, offset = shared.value.T
        starts = length << 48 | first
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch["length"].to_numpy().astype(np.int64)
            number = batch["position"].to_numpy().astype(np.int64)
            run = np.searchsorted(starts, own << 48 | number, "right") - 1
            row, column = np.divmod(number - first[run], each[run])
            found = [pa.array(sequence[run] + row), pa.array(offset[run] + column * own)]
            kept = [batch[name] for name in names]
            yield pa.record_batch([*kept, *found], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return number_within(pieces, "length").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary: bytes | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their places; see ``token_pieces`` and ``pack``."""
    return pack(cut_lineage(token_pieces(docs, vocabulary or read_vocabulary(), capacity)), capacity)
