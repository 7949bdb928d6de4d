"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` holds the hash of every prefix of a text, so the hash of any span takes two
look-ups. That answers whether two spans are equal, and a binary search over lengths finds how far
two places agree. A fingerprint is the hash of the whole text and the smallest hashes of its spans,
taken at every place, which tell how much two texts have in common in any script.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two primes below 2**31 and a base for each: products fit 64 bits, and both hashes make 62 bits.
PRIMES = (2147483629, 2147483587)
BASES = (911382323, 972663749)
SPAN = 24
KEPT = 64


class _Powers:
    """The powers of a number modulo a prime, computed as far as they have been asked for."""

    def __init__(self, base: int, prime: int) -> None:
        self.base, self.prime, self.known = base, prime, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), self.prime))
            self.known = np.concatenate([self.known, self.known * step % np.uint64(self.prime)])
        return self.known[:n]


POWERS = [_Powers(b, p) for b, p in zip(BASES, PRIMES)]
INVERSES = [_Powers(pow(b, -1, p), p) for b, p in zip(BASES, PRIMES)]


class PrefixHashes:
    """Hashes of all prefixes of ``text`` by code points."""

    def __init__(self, text: str) -> None:
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        values, self.prefixes = self.codes.astype(np.uint64) + np.uint64(1), []
        for powers in POWERS:
            prime = np.uint64(powers.prime)
            sums = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(values * powers.upto(len(values)) % prime, out=sums[1:])
            self.prefixes.append(sums % prime)

    def __len__(self) -> int:
        return len(self.codes)

    def spans(self, start, end) -> np.ndarray:
        """The 62-bit hashes of the spans from ``start`` to before ``end`` (numbers or arrays)."""
        halves = []
        for sums, inverses in zip(self.prefixes, INVERSES):
            prime = np.uint64(inverses.prime)
            inside = (sums[end] + prime - sums[start]) % prime
            halves.append(inside * inverses.upto(len(sums))[start] % prime)
        return halves[0] << np.uint64(31) | halves[1]

    def common_length(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.spans(start, start + middle) == other.spans(other_start, other_start + middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return low

    def sketch(self, span: int = SPAN, kept: int = KEPT) -> np.ndarray:
        """The ``kept`` smallest 32-bit hashes of the spans from every place in the text.

        A text shorter than ``span`` is one span.
        """
        if not len(self):
            return np.empty(0, dtype=np.uint64)
        starts = np.arange(max(1, len(self) - span + 1))
        hashes = self.spans(starts, np.minimum(starts + span, len(self)))
        mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
        # Hashes spread evenly, so the smallest ones nearly always lie below this bound.
        low = np.unique(mixed[mixed < 2**32 * 4 * kept // len(mixed)])
        return (low if len(low) >= kept else np.unique(mixed))[:kept]

    def fingerprint(self) -> str:
        """The whole text's length and hash, then the sketch, in hexadecimal digits."""
        whole = f"{len(self):08x}{int(self.spans(0, len(self))):016x}"
        return whole + self.sketch().astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """About how much of two texts is the same, 0 to 1, from their fingerprints.

    The sketches estimate the share of common spans; equal fingerprints give 1.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f[24:]), ">u4") for f in (one, other))
    union = np.union1d(a, b)[: max(len(a), len(b))]
    if not len(union):
        return 0.0
    shared = len(np.intersect1d(np.intersect1d(a, b), union)) / len(union)
    return 2 * shared / (1 + shared)


def in_descending_order(docs: DataFrame, buckets: int) -> DataFrame:
    """The documents in ``buckets`` ranges of ``doc_id``, each followed by its next document.

    Columns: ``bucket``, ``guest``, ``doc_id``, ``text``. A bucket's guest is the document that
    comes after its last one in descending order, and the first one of all for the last bucket.
    Sorted by bucket, guest and descending id, every document stands right before its next one.
    Each text moves once, except for one guest per bucket. Null ids come last.
    """
    ids = docs.select("doc_id").where("doc_id is not null")
    bounds = np.unique(ids.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.2 / buckets))

    @F.pandas_udf("int")
    def bucket(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_ids.fillna(-np.inf).to_numpy(), "right").astype(np.int32))

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = rows.withColumn("bucket", bucket(F.col("doc_id").cast("double"))).withColumn("guest", F.lit(False))
    firsts = docs.select("doc_id", bucket(F.col("doc_id").cast("double")).alias("bucket"))
    first = sorted((r[0], r[1]) for r in firsts.groupBy("bucket").agg(F.max("doc_id")).collect())
    visits = [(first[i - 1][1], first[i][0]) for i in range(len(first))]
    guests = docs.sparkSession.createDataFrame(visits, "guest_id long, bucket int")
    visiting = rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("guest_id"))).drop("guest_id")
    return placed.unionByName(visiting.withColumn("guest", F.lit(True)))


def fingerprints_of_documents(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The last half of the edited copy (rounded down) comes from the start of the next document by
    descending ``doc_id``; after the last one comes the first. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``common_chars``, how long the text and its edited copy agree from the start. Null texts count
    as empty. Among rows with the same id, texts go in ascending order.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the document that waits for its next one
        for batch in batches:
            rows = []
            for place, guest, doc_id, text in zip(*(batch[c].to_pylist() for c in ("bucket", "guest", "doc_id", "text"))):
                same_bucket = before is not None and before[0] == place
                if guest and not same_bucket:
                    continue
                hashes = PrefixHashes(text)
                mark = hashes.fingerprint()
                if same_bucket:
                    rows.append(_edit(*before[1:], text, mark))
                before = None if guest else (place, doc_id, text, hashes, mark)
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("common_chars", pa.int64())])
    order = ["bucket", "guest", F.col("doc_id").desc_nulls_last(), "text"]
    placed = in_descending_order(docs.select(F.col("doc_id").cast("long"), "text"), buckets)
    return placed.repartition("bucket").sortWithinPartitions(*order).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, common_chars long",
    )


def _edit(doc_id: int | None, text: str, hashes: PrefixHashes, mark: str, following: str, next_mark: str) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    edited_hashes = PrefixHashes(edited)
    edited_mark = edited_hashes.fingerprint()
    return (
        doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
        likeness(mark, edited_mark), likeness(mark, next_mark), hashes.common_length(0, edited_hashes, 0),
    )
