"""Banded bit-parallel edit distance as a column expression.

Follows Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003): a bit vector
holds the deltas between adjacent cells in a band that slides down the diagonal of the distance matrix,
so strings of any length need one step per character.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    flatten,
    get,
    getbit,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from covermill.llm.staging import bind

# The band of 2 * limit + 1 cells and its carry bit must fit in a signed 64-bit integer.
MAX_EDIT_LIMIT = 30


def code_points(text: Column) -> Column:
    """Convert text to an array of code points. Works in blocks because splitting allocates an object per character."""
    blocks = regexp_extract_all(text, lit("(?s).{1,4096}+"), 0)
    return flatten(
        transform(
            blocks,
            lambda block: transform(split(block, ""), lambda char: F.ascii(char)),
        )
    )


def _common_affix_length(
    a: Column,
    b: Column,
    take_affix: Callable[[Column, Column], Column],
    max_length: Column,
) -> Column:
    """Find the length of the common prefix or suffix by binary search, up to ``max_length``."""

    def try_extend(length: Column, bit: Column) -> Column:
        def accept_if_equal(candidate: Column) -> Column:
            return when(
                (candidate <= max_length)
                & (take_affix(a, candidate) == take_affix(b, candidate)),
                candidate,
            ).otherwise(length)

        return bind(length + call_function("shiftleft", lit(1), bit), accept_if_equal)

    return aggregate(
        sequence(log2(max_length + 1).cast("int"), lit(0), lit(-1)), lit(0), try_extend
    )


def common_affix_lengths(a: Column, b: Column) -> Column:
    """Return the lengths of the common prefix (``head``) and suffix (``tail``). The two never overlap."""
    shorter_len = least(F.length(a), F.length(b))

    def add_suffix_length(prefix_len: Column) -> Column:
        suffix_len = bind(
            shorter_len - prefix_len,
            lambda max_length: _common_affix_length(a, b, right, max_length),
        )
        return struct(prefix_len.alias("head"), suffix_len.alias("tail"))

    return bind(
        bind(
            shorter_len, lambda max_length: _common_affix_length(a, b, left, max_length)
        ),
        add_suffix_length,
    )


def _banded_distance(rows: Column, columns: Column, limit: int) -> Column:
    """Compute the edit distance of two arrays whose lengths differ by at most ``limit``.

    A result above ``limit`` only means that the limit was exceeded. While computing column ``j`` (zero-based), bit
    ``i`` represents ``rows[j - limit + i]``. The score follows the diagonal that ends in the matrix's last cell,
    along which it never decreases.
    """
    width = 2 * limit + 1
    band_mask = lit((1 << width) - 1).cast("bigint")
    length_diff = size(rows) - size(columns)

    def bitwise_or(*vectors: Column) -> Column:
        return reduce(Column.bitwiseOR, vectors)

    def bitwise_nor(*vectors: Column) -> Column:
        return bitwise_or(*vectors).bitwiseXOR(band_mask)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, score: Column, column: Column
    ) -> Column:
        fields = {"rises": vertical_pos, "falls": vertical_neg, "score": score}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items()),
            column.alias("column"),
        )

    def step(state: Column, character: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(matches: Column) -> Column:
            return bitwise_or(
                (matches.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                matches,
                vertical_neg,
            ).bitwiseAND(band_mask)

        def advance(diagonal_zero: Column) -> Column:
            horizontal_pos = bitwise_or(
                vertical_neg, bitwise_nor(diagonal_zero, vertical_pos)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_zero = shiftright(diagonal_zero, 1)
            score = state["score"] + 1 - getbit(diagonal_zero, limit + length_diff)
            return make_state(
                bitwise_or(horizontal_neg, bitwise_nor(shifted_zero, horizontal_pos)),
                shifted_zero.bitwiseAND(horizontal_pos),
                score,
                state["column"] + 1,
            )

        comparisons = (
            get(rows, state["column"] + (bit - limit)) == character
            for bit in range(width)
        )
        matches = bitwise_or(
            *(
                when(is_equal, 1 << bit).otherwise(0)
                for bit, is_equal in enumerate(comparisons)
            )
        )
        return when(state["score"] > limit, state).otherwise(
            bind(bind(matches, compute_diagonal_zero), advance)
        )

    # Treat rows above the matrix as its mirror image, so that the first row evaluates to 0, 1, 2, ...
    upper_mask = (1 << limit) - 1
    return aggregate(
        columns,
        make_state(band_mask - upper_mask, lit(upper_mask), F.abs(length_diff), lit(0)),
        step,
    )["score"]


def within_edits(a: Column, b: Column, limit: int) -> Column:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``. False if either is null."""
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"limit must be between 0 and {MAX_EDIT_LIMIT}, not {limit}")

    def compute_distance(affixes: Column) -> Column:
        prefix_len = affixes["head"]
        suffix_len = affixes["tail"]
        trimmed = (
            code_points(
                substring(
                    text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                )
            )
            for text in (a, b)
        )
        return bind(
            array(*trimmed), lambda pair: _banded_distance(pair[0], pair[1], limit)
        )

    lengths_within_limit = F.abs(F.length(a) - F.length(b)) <= limit
    return when(
        lengths_within_limit,
        bind(common_affix_lengths(a, b), compute_distance) <= limit,
    ).otherwise(False)


# An edit removes at most two bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def bigram_sketch(text: Column) -> Column:
    """Build a 64-bit parity sketch of hashed bigrams. An edit flips at most :data:`SKETCH_BITS_PER_EDIT` bits."""

    def compute_parities(characters: Column) -> Column:
        def flip_bit(sketch: Column, index: Column) -> Column:
            bigram_hash = F.hash(get(characters, index - 1), get(characters, index))
            return sketch.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bigram_hash)
            )

        return aggregate(
            sequence(lit(0), size(characters)), lit(0).cast("bigint"), flip_bit
        )

    return bind(code_points(text), compute_parities)
