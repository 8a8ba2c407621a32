"""Find and remove every substring of a minimum length that occurs more than once in a corpus.

The suffix array is sparse and partitioned: it holds the suffixes at content-defined anchors, and each anchor's
partition is built and scanned independently. Text is fetched only for anchors that occur more than once, and only
once per distinct segment, so a passage in a third of all documents costs no more than one in two documents. A hot
anchor, with too many distinct segments for one task, is split by searching those segments with a longer anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from covermill.llm.repeats.anchors import SEGMENT_COLUMNS, cut_pieces
from covermill.llm.repeats.passages import (
    CODE_BYTES,
    SPANS_TYPE,
    add_passages,
    word_codes,
)
from covermill.llm.repeats.suffix_array import Segment, maximal_repeats
from covermill.llm.staging import (
    unpack_documents,
    bind,
    join_without_broadcast,
    join_by_size,
    keyed_texts,
    materialize_stage,
    join_decisions,
)
from covermill.llm.tasks import (
    group_bounds,
    map_batches,
    map_groups,
    make_text_udf,
    utf8,
)
from covermill.sizing import weigh
from covermill.workspace import materialize

_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "offset": pa.int32(),
        "size": pa.int32(),
        "repeat_id": pa.binary(),
    }
)
_MATCHES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least ``min_length`` bytes.

    Repeats are located through anchors of ``anchor_length`` bytes. An anchor's segments are scanned together if they
    total at most ``task_bytes``. Neither setting affects which bytes are reported as repeated.
    """

    min_length: int = 400
    anchor_length: int = 128
    task_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.min_length:
            raise ValueError("anchor_length must be between 1 and min_length")

    def narrowed(self) -> RepeatSearchConfig:
        """Return the config for splitting hot anchors. Recursion ends at full-window anchors, with one segment each."""
        return replace(
            self,
            anchor_length=self.min_length - (self.min_length - self.anchor_length) // 3,
        )

    def for_words(self, word_count: int) -> RepeatSearchConfig:
        """Return the config for repeats of ``word_count`` encoded words, with the same anchor-to-repeat ratio."""
        if word_count < 1:
            raise ValueError(f"a passage needs at least one word, not {word_count}")
        length = word_count * CODE_BYTES
        return replace(
            self,
            min_length=length,
            anchor_length=max(1, length * self.anchor_length // self.min_length),
        )


def _iter_matches(pieces: Sequence[Segment], min_length: int) -> Iterator[tuple]:
    """Yield one match for each repeat and each segment that contains it."""
    for left, right, indices in maximal_repeats(pieces, min_length):
        text, anchor_at, _ = pieces[min(indices)]
        repeat_id = xxh3_128_digest(text[anchor_at - left : anchor_at + right])
        yield from (
            (index, pieces[index].anchor_at - left, left + right, repeat_id)
            for index in indices
        )


def _iter_merged_matches(pieces: Sequence[Segment], min_length: int) -> Iterator[tuple]:
    """Merge each segment's repeats, which all overlap at the anchor, into a single match."""
    max_left = [0] * len(pieces)
    max_right = [0] * len(pieces)
    for left, right, indices in maximal_repeats(pieces, min_length):
        for index in indices:
            if left > max_left[index]:
                max_left[index] = left
            if right > max_right[index]:
                max_right[index] = right
    for index, (left, right) in enumerate(zip(max_left, max_right)):
        if right:
            yield index, pieces[index].anchor_at - left, left + right, None


def _scan_anchors(
    batch: pa.RecordBatch, min_length: int, unite: bool
) -> Iterator[pa.RecordBatch]:
    segments = list(
        map(Segment, *(batch[name].to_pylist() for name in Segment._fields))
    )
    matches = (
        (start + index, *fields)
        for start, end in group_bounds(batch, "anchor")
        for index, *fields in (_iter_merged_matches if unite else _iter_matches)(
            segments[start:end], min_length
        )
    )
    while rows := list(islice(matches, _MATCHES_PER_BATCH)):
        row_indices, *columns = map(list, zip(*rows))
        yield pa.record_batch(
            [batch["digest"].take(row_indices), *columns], schema=_MATCH_SCHEMA
        )


def _find_candidate_segments(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the occurrences of segments whose anchor occurs more than once."""
    schema = f"{texts.drop('text').schema.toDDL()}, {from_arrow_schema(pa.schema(SEGMENT_COLUMNS)).toDDL()}"
    segment_batch = partial(
        cut_pieces, window=search.min_length, anchor_length=search.anchor_length
    )
    segments = materialize(
        map_batches(texts, segment_batch, schema).withColumn(
            "repeated", expr("repeated OR copies > 1")
        )
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(expr("count(*) > 1 OR bool_or(repeated) AS shared"))
        .where("shared")
    )
    return join_without_broadcast(
        segments, weigh(shared_anchors.select("anchor")), "anchor", "left_semi"
    )


def _fetch_distinct_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Deduplicate segments and fetch the bytes of each as ``text``."""
    distinct_segments = occurrences.groupBy(
        "anchor", "digest", "length", "anchor_at"
    ).agg(
        expr("count(*) > 1 OR bool_or(repeated) AS repeated"),
        expr("min(struct(key, start)) AS source"),
    )
    request = struct(
        "anchor", "digest", "anchor_at", "repeated", "length", "source.start"
    )
    requests = distinct_segments.groupBy("source.key").agg(
        collect_list(request).alias("requests")
    )
    with_text = transform(
        "requests",
        lambda r: r.withField("text", substring("text", r["start"] + 1, r["length"])),
    )
    return (
        join_without_broadcast(texts, weigh(requests), "key")
        .select(inline(with_text))
        .drop("start")
    )


def _find_repeats(
    texts: DataFrame, search: RepeatSearchConfig, unite: bool
) -> DataFrame:
    """Find repeats in ``(key, text, repeated)`` rows and return them as ``(key, offset, size, repeat_id)``."""
    spark = texts.sparkSession
    occurrences = materialize_stage(
        spark, lambda: _find_candidate_segments(texts, search)
    ).rows
    segments = materialize_stage(
        spark, lambda: _fetch_distinct_segments(texts, occurrences)
    ).rows
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    splittable = lit(search.anchor_length < search.min_length)
    hot_anchors = weigh(
        anchor_sizes.where(splittable & (col("bytes") > search.task_bytes)).select(
            "anchor"
        )
    )

    scan = partial(_scan_anchors, min_length=search.min_length, unite=unite)
    regular_segments = join_by_size(segments, hot_anchors, "anchor", "left_anti")
    matches = map_groups(
        regular_segments, "anchor", scan, from_arrow_schema(_MATCH_SCHEMA).toDDL()
    )
    if hot_anchors.row_count:
        hot_segments = join_by_size(
            segments, hot_anchors, "anchor", "left_semi"
        ).selectExpr("digest AS key", "text", "repeated")
        matches = matches.unionByName(
            _find_repeats(hot_segments, search.narrowed(), unite).withColumnRenamed(
                "key", "digest"
            )
        )

    matched_occurrences = join_without_broadcast(occurrences, weigh(matches), "digest")
    stride = col("length") - search.min_length + 1
    first_offset = col("start") + col("offset")
    last_copy_shift = (col("copies") - 1) * stride
    if unite:
        return matched_occurrences.select(
            "key",
            first_offset.alias("offset"),
            (col("size") + last_copy_shift).alias("size"),
            "repeat_id",
        )
    copy_offset = explode(
        sequence(first_offset, first_offset + last_copy_shift, stride)
    )
    return matched_occurrences.select(
        "key", copy_offset.alias("offset"), "size", "repeat_id"
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return keyed_texts(docs).select(
        "key", utf8("text").alias("text"), lit(False).alias("repeated")
    )


def _group_overlapping_spans(spans: DataFrame, *partition_cols: str) -> GroupedData:
    """Group overlapping or adjacent spans, deriving ``start`` and ``end`` from their ``offset`` and ``size``."""
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.selectExpr("*", "offset AS start", "offset + size AS end")
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*partition_cols, "run")
    )


def _chain_repeats(matches: DataFrame) -> DataFrame:
    """Merge repeats from adjacent anchors whose occurrences differ only by a constant offset.

    Returns the ``repeat_id`` of each chain's first repeat and the chain's ``length``.
    """
    first_occurrences = weigh(
        matches.groupBy("repeat_id").agg(F.min(struct("key", "offset")).alias("first"))
    )
    pattern = expr(
        "struct(count(*), bit_xor(xxhash64(key, offset - first.offset))) AS pattern"
    )
    repeats = (
        join_without_broadcast(matches, first_occurrences, "repeat_id")
        .groupBy("repeat_id", "size", "first")
        .agg(pattern)
    )
    chains = _group_overlapping_spans(
        repeats.select("repeat_id", "size", "pattern", "first.*"), "pattern", "key"
    )
    agg_exprs = expr("min_by(repeat_id, struct(start, end)) AS repeat_id"), expr(
        "max(end) - min(start) AS length"
    )
    return chains.agg(*agg_exprs).select("repeat_id", "length")


def repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return all occurrences of each maximal repeat: ``repeat_id``, ``doc_id``, and ``start`` and ``length`` in bytes.

    A repeat is truncated where it continues into a long passage with more occurrences, which forms its own group.
    Edge cases are handled as in :func:`mark_repeats`, except that rows with the same id and text are listed once.
    """

    def build_groups() -> DataFrame:
        matches = materialize(
            _find_repeats(_as_bytes(docs), search, unite=False).distinct()
        )
        chained = join_without_broadcast(
            matches, weigh(_chain_repeats(matches)), "repeat_id"
        )
        return chained.selectExpr(
            "lower(hex(repeat_id)) AS repeat_id",
            "key.doc_id",
            "offset AS start",
            "length",
        )

    return materialize_stage(docs.sparkSession, build_groups).rows


def _collect_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted array of byte ``spans`` per ``key``."""
    spans = _group_overlapping_spans(matches, "key").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    return spans.groupBy("key").agg(array_sort(collect_list("span")).alias("spans"))


def _find_repeated_passages(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the repeated spans of the word-encoded text as ``passages``, per ``key``."""
    codes = make_text_udf(texts.sparkSession, word_codes, "binary")(col("text"))
    return _collect_spans(
        _find_repeats(materialize(texts.withColumn("text", codes)), search, unite=True)
    ).toDF("key", "passages")


def mark_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    min_words: int | None = None,
    united_as: str = "spans",
) -> DataFrame:
    """Add ``spans``: the maximal ``[start, end)`` ranges of UTF-8 bytes in ``text`` that are covered by repeats.

    A repeat is a substring of ``search.min_length`` bytes that also occurs elsewhere in the input, in the same document
    or another, overlapping or not. All its occurrences are marked. Null and short texts have no spans. Every row is a
    document, so duplicate rows match each other, and ids may be null. Input columns are preserved, but an existing
    ``spans`` column is overwritten.

    With ``min_words``, a second search also finds repeats of that many consecutive words, regardless of byte length
    or the ASCII whitespace between them. Each such passage is marked from its first byte to its last. The merged spans
    of both searches are written to ``united_as``; if that names another column, ``spans`` holds only the byte search's.
    """
    spark, texts = docs.sparkSession, _as_bytes(docs)
    word_search = None if min_words is None else search.for_words(min_words)
    byte_spans = materialize_stage(
        spark, lambda: _collect_spans(_find_repeats(texts, search, unite=True))
    )
    spans = coalesce("spans", array())
    if not word_search:
        return unpack_documents(join_decisions(docs, byte_spans), spans=spans)

    all_spans = materialize_stage(
        spark,
        lambda: join_without_broadcast(
            _find_repeated_passages(texts, word_search), byte_spans, "key", "full"
        ),
    )
    merge_udf = arrow_udf(
        add_passages, from_arrow_type(SPANS_TYPE)
    ).asNondeterministic()
    text_if_needed = when(isnotnull("passages"), utf8("doc.text"))
    marked = join_decisions(docs, all_spans).withColumn(
        "united", merge_udf(text_if_needed, "spans", "passages")
    )
    return unpack_documents(marked, **{"spans": spans, united_as: col("united")})


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans``. ``whole_characters`` also drops partially covered characters."""

    def drop_spans(data: Column) -> Column:
        def align_to_char_boundary(position: Column, direction: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                return offset + when(
                    substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), direction
                ).otherwise(0)

            return (
                aggregate(array_repeat(lit(0), 3), position, skip_continuation_byte)
                if whole_characters
                else position
            )

        def extract_gap(index: Column) -> Column:
            start = align_to_char_boundary(zeroifnull(get(spans, index - 1)["end"]), 1)
            end = align_to_char_boundary(
                coalesce(get(spans, index)["start"], F.length(data)), -1
            )
            return substring(data, start + 1, end - start).cast("string")

        return array_join(
            transform(sequence(lit(0), size(spans)), extract_gap), ""
        ).cast("binary")

    return bind(utf8(text), drop_spans)


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Run :func:`mark_repeats` and remove the spans from ``text`` at character boundaries. A null text stays null."""
    text, spans = col("text"), col("spans")
    deduplicated_text = remove_spans(text, spans, whole_characters=True).cast("string")
    marked = mark_repeats(docs, search, min_words)
    return marked.withColumn(
        "text", when(size(spans) > 0, deduplicated_text).otherwise(text)
    )
