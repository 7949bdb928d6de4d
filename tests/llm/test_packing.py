"""Packing: token ids as the tokenizer makes them, gapless sequences, near the fewest."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from contrail.llm.packing import fullest_combination, packed_documents, slack_plan

WORDS = ["the", " über", "naïve", "\n\n", "  ", "42", "don't", "—", "🙂", "x" * 30, "\t", "<|endoftext|>", "é"]


def test_pieces_hold_the_documents_ids(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 900))) for _ in range(60)] + [None, "", "a b " * 9000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])]
    got = packed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])[:: 2 if i == 7 and len(by_doc[7]) > 1 else 1]
        at = 0
        for n, r in enumerate(pieces):
            assert (r["piece"], r["start"]) == (n, at)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            assert r["length"] == 2048 or n == 0
            at += r["length"]
        assert at == len(ids)
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    alone = sum(r["length"] > 1024 for r in got)  # no two of these fit together
    assert len(by_sequence) <= max(alone, 1.05 * sum(r["length"] for r in got) / 2048) + 1


def test_no_documents(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fullest_combination_matches_trying_all():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        room, sums = rng.randint(0, 60), {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1)}
        chosen = fullest_combination(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_plan_places_every_piece_once():
    counts = {2048: 3, 1500: 10, 548: 7, 30: 400, 1: 5}
    plan = slack_plan(counts)
    fill = defaultdict(int)
    for length, count in counts.items():
        runs = plan[plan[:, 0] == length]
        for run, (_, first, each, sequence, _) in enumerate(runs):
            end = runs[run + 1][1] if run + 1 < len(runs) else count
            for number in range(first, end):
                fill[sequence + (number - first) // each] += length
    assert sum(fill.values()) == sum(n * c for n, c in counts.items())
    assert max(fill.values()) <= 2048 and len(fill) == 19
