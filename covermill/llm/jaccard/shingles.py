"""Convert texts to sets of word shingles and find the shingles shared between sets.

Shingles that occur in exactly the same sets are interchangeable and form a *bundle*. A set contains either all of a
bundle or none of it, so its size and weighted bundles determine its exact overlap with any other set. A set with no
similar sets has few or no bundles, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from covermill.llm.tasks import (
    byte_slices,
    unflatten_bytes,
    flatten_bytes,
    group_bounds,
    concat_ranges,
)
from covermill.llm.words import hash_words

POSTINGS_SCHEMA = "bucket long, shingles binary, set_ids binary, counts binary"
BUNDLE_MEMBERSHIP_SCHEMA = (
    "set_id binary, bundle long, holders long, pivot long, weight long"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ID_BYTES = 16
_SORT_PASSES = 8


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _get_id_prefixes(set_ids: pa.Array) -> np.ndarray:
    """Return the first 8 bytes of each set id as an int64."""
    return flatten_bytes(set_ids)[0].view(np.int64)[::2]


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct 64-bit shingle hashes in one flat array, with each set's size and 128-bit id."""

    shingles: np.ndarray
    sizes: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle each text. A text shorter than ``width`` words yields one shingle, or none if it has no words."""
        word_hashes, lengths = hash_words(texts, lower_case=True)
        starts = np.cumsum(lengths + width) - (lengths + width)
        padded = np.zeros(starts[-1] + lengths[-1] + width, np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            shingle_hashes = _mix_hash(
                shingle_hashes + padded[shift : shift + len(shingle_hashes)]
            )

        counts = np.maximum(lengths - width + 1, lengths > 0)
        sets = []
        for start, count in zip(starts.tolist(), counts.tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[start : start + count].view(np.int64)
            )
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        ids = pa.array(map(xxh3_128_digest, sets), pa.binary())
        return cls(np.concatenate(sets), np.fromiter(map(len, sets), np.int64), ids)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def among(self, fraction: float) -> np.ndarray:
        """Return a mask of the shingles in the given fraction of the hash space, consistent across all sets."""
        return (self.shingles >> 16) & 0xFFFF < fraction * 0x10000


def describe_sets(
    batch: pa.RecordBatch, width: int, screen_share: float, sample_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``node``, ``set_id``, ``label``, ``size``, ``screened`` shingle count and ``sample``."""
    for chunk in byte_slices(batch["text"]):
        sets = ShingleSets.of(batch["text"][chunk], width)
        labels = _get_id_prefixes(sets.ids)
        set_idx = sets.owners
        is_sampled = (
            _mix_hash((sets.shingles ^ labels[set_idx]).view(np.uint64))
            <= sample_share * 2.0**64
        )
        offsets = np.searchsorted(
            set_idx[is_sampled], np.arange(len(labels) + 1)
        ).astype(np.int32)
        sample = pa.ListArray.from_arrays(offsets, sets.shingles[is_sampled])
        screened_counts = np.bincount(
            set_idx[sets.among(screen_share)], minlength=len(labels)
        )
        columns = [
            batch["node"][chunk],
            sets.ids,
            labels,
            sets.sizes,
            screened_counts,
            sample,
        ]
        yield pa.record_batch(
            columns, ["node", "set_id", "label", "size", "screened", "sample"]
        )


@dataclass(frozen=True)
class BucketRouting:
    """Skew-aware routing: postings are bucketed by shingle, or by set for those in the sorted ``hot_shingles``.

    Each hot shingle forms its own bundle, with its pivot in ``hot_pivots``. For a heavily duplicated set, only the
    representative document listed in ``senders`` emits postings.
    """

    hot_shingles: np.ndarray
    hot_pivots: np.ndarray
    senders: Mapping[bytes, int | None]

    def is_hot(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles that are in ``hot_shingles``."""
        if not len(self.hot_shingles):
            return np.zeros(len(shingles), bool)
        return (
            self.hot_shingles.take(
                np.searchsorted(self.hot_shingles, shingles), mode="clip"
            )
            == shingles
        )


def partition_postings(
    batch: pa.RecordBatch,
    width: int,
    fraction: float,
    num_buckets: int,
    routing: BucketRouting,
) -> Iterator[pa.RecordBatch]:
    """Yield one :data:`POSTINGS_SCHEMA` row per chunk of texts and bucket, with packed shingles and per-set counts."""
    for chunk in byte_slices(batch["text"]):
        sets = ShingleSets.of(batch["text"][chunk], width)
        documents = enumerate(
            zip(sets.ids.to_pylist(), batch["node"].field("doc_id")[chunk].to_pylist())
        )
        row_by_set = {
            set_id: row
            for row, (set_id, doc_id) in documents
            if routing.senders.get(set_id, doc_id) == doc_id
        }
        mask = np.repeat(
            np.isin(np.arange(len(sets.sizes)), list(row_by_set.values())), sets.sizes
        ) & sets.among(fraction)
        shingles, set_idx = sets.shingles[mask], sets.owners[mask]
        buckets = (
            np.where(
                routing.is_hot(shingles), _get_id_prefixes(sets.ids)[set_idx], shingles
            )
            >> 32
        ) % num_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        shingles, set_idx, buckets = shingles[order], set_idx[order], buckets[order]
        offsets, runs = (
            np.append(_run_starts(*keys), len(buckets))
            for keys in ([buckets], [buckets, set_idx])
        )
        first_runs = np.searchsorted(runs, offsets)
        packed = [
            unflatten_bytes(shingles, 8 * offsets),
            unflatten_bytes(
                flatten_bytes(sets.ids.take(set_idx[runs[:-1]]))[0],
                _ID_BYTES * first_runs,
            ),
            unflatten_bytes(np.diff(runs).astype(np.int32), 4 * first_runs),
        ]
        columns = [
            buckets[offsets[:-1]],
            *(column.cast(pa.binary()) for column in packed),
        ]
        yield pa.record_batch(columns, ["bucket", "shingles", "set_ids", "counts"])


def _find_shared_postings(
    shingles: np.ndarray,
    set_idx: np.ndarray,
    labels: np.ndarray,
    routing: BucketRouting,
) -> np.ndarray:
    """Return a 4 x N array (set index, bundle, set count, pivot) with one column per potentially shared posting."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = set_idx[order]
    is_repeat = shingles[1:] == shingles[:-1]
    is_shared = routing.is_hot(shingles)
    is_shared[1:] |= is_repeat
    is_shared[:-1] |= is_repeat
    shingles = shingles[is_shared]
    set_idx = set_idx[is_shared]
    set_idx = set_idx[np.lexsort((set_idx, shingles))]
    distinct_idx = _run_starts(shingles, set_idx)
    shingles = shingles[distinct_idx]
    set_idx = set_idx[distinct_idx]

    starts = _run_starts(shingles)
    counts = np.diff(starts, append=len(shingles))
    stats = np.stack(
        [
            np.add.reduceat(labels[set_idx], starts),
            counts,
            np.minimum.reduceat(labels[set_idx], starts),
        ]
    )
    is_hot = routing.is_hot(shingles[starts])
    stats[0, is_hot], stats[1, is_hot] = (
        shingles[starts[is_hot]],
        np.iinfo(np.int64).max,
    )
    stats[2, is_hot] = routing.hot_pivots[
        np.searchsorted(routing.hot_shingles, shingles[starts[is_hot]])
    ]
    postings = np.vstack([set_idx, np.repeat(stats, counts, axis=1)])
    return postings[:, postings[2] > 1]


def find_bundles(
    batch: pa.RecordBatch, routing: BucketRouting
) -> Iterator[pa.RecordBatch]:
    """Aggregate complete buckets of postings into :data:`BUNDLE_MEMBERSHIP_SCHEMA` rows.

    ``weight`` is the number of the bundle's shingles that the set has in the bucket. A bundle's id is the sum of the
    labels of the sets containing it, and its pivot is the smallest of those labels.
    """
    keys = ["owner", "bundle", "holders", "pivot"]
    for start, end in group_bounds(batch, "bucket"):
        shingles, ids, counts = (
            flatten_bytes(batch[name][start:end])[0]
            for name in ("shingles", "set_ids", "counts")
        )
        encoded = unflatten_bytes(
            ids, np.arange(0, len(ids) + 1, _ID_BYTES)
        ).dictionary_encode()
        set_idx = np.repeat(encoded.indices.to_numpy(), counts.view(np.int32))
        labels = _get_id_prefixes(encoded.dictionary)
        pass_ids = shingles[::8] % _SORT_PASSES
        weights = []
        for pass_id in range(_SORT_PASSES):
            indices = np.flatnonzero(pass_ids == pass_id)
            postings = _find_shared_postings(
                shingles.view(np.int64)[indices], set_idx[indices], labels, routing
            )
            weights.append(
                pa.table(list(postings), keys)
                .group_by(keys, False)
                .aggregate([([], "count_all")])
            )
        for totals in (
            pa.concat_tables(weights)
            .group_by(keys, False)
            .aggregate([("count_all", "sum")])
            .to_batches()
        ):
            set_ids = encoded.dictionary.take(totals["owner"]).cast(pa.binary())
            columns = [
                set_ids,
                *(totals[name] for name in keys[1:]),
                totals["count_all_sum"],
            ]
            yield pa.record_batch(columns, ["set_id", *keys[1:], "weight"])
