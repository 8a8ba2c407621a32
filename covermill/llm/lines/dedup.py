"""Line deduplication with a partition-based edit-distance join, using only DataFrame operations.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` contains one of them unchanged at
a nearby offset (Li et al., "Pass-Join", 2011). Exact duplicates are collapsed first. Each distinct line then indexes
its segment hashes and probes that index with its substring hashes. Only candidates that share a key are fetched and
verified by edit distance. Hot keys, such as those of lines generated from one template, are split once more by
segmenting only the region in which their lines differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    replace,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from covermill.llm.lines.edit_distance import (
    MAX_EDIT_LIMIT,
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    common_affix_lengths,
    within_edits,
)
from covermill.llm.staging import (
    unpack_documents,
    bind,
    join_without_broadcast,
    join_by_size,
    keyed_texts,
    materialize_stage,
    join_decisions,
)
from covermill.sizing import weigh
from covermill.workspace import materialize

# Width of a length bucket. Lines in one bucket use the same segment size, so most probe one index instead of five.
_LENGTH_CLASS = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or both have at least ``min_length`` characters and are within ``max_edits``.

    Keys shared by more than ``crowd_lines`` lines are split again. Candidates are then compared in tiles of about
    ``tile_lines`` lines per side. These two settings affect performance only, not results.
    """

    max_edits: int = 2
    min_length: int = 32
    tile_lines: int = 256
    crowd_lines: int = 2_048

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= MAX_EDIT_LIMIT
            or self.min_length <= self.max_edits
        ):
            raise ValueError(
                f"max_edits must be between 0 and {MAX_EDIT_LIMIT}, and below min_length"
            )

    @property
    def segments(self) -> int:
        """The number of segments indexed per line."""
        return self.max_edits + 1

    def probes(
        self,
        line: Column,
        prefix_len: Column | int = 0,
        suffix_len: Column | int = 0,
        class_width: int = _LENGTH_CLASS,
    ) -> Column:
        """Return a line's probe keys. The first :attr:`segments` keys are also the ones it is indexed under.

        At least one segment is unchanged and has no more edits on either side than it has segments on that side.
        Each segment is therefore positioned from the nearer end of the line, which minimizes its possible shift. This
        holds for any disjoint segments, so a prefix and suffix can be skipped if all lines skip the same lengths.
        """
        rank_from_end = {
            segment: min(segment, self.max_edits - segment)
            for segment in range(self.segments)
        }
        segment_shifts = [
            (segment, shift)
            for segment, rank in rank_from_end.items()
            for shift in range(-rank, rank + 1)
        ]
        segment_shifts.sort(key=lambda pair: abs(pair[1]))

        def get_length_bucket(length: Column) -> Column:
            return floor(greatest(length - self.min_length, lit(0)) / class_width).cast(
                "int"
            )

        def build_bucket_keys(length: Column, bucket: Column) -> Column:
            usable_length = greatest(
                bucket * class_width + self.min_length - prefix_len - suffix_len, lit(0)
            )
            size = floor(usable_length / self.segments).cast("int")

            def hash_segment(segment: int, shift: int) -> Column:
                offset = size * rank_from_end[segment] + shift
                start = (
                    prefix_len + offset
                    if rank_from_end[segment] == segment
                    else length - suffix_len - offset - size
                )
                return xxhash64(bucket, lit(segment), substring(line, start + 1, size))

            return array(*(hash_segment(*pair) for pair in segment_shifts))

        def build_all_keys(length: Column) -> Column:
            nearby_buckets = sequence(
                get_length_bucket(length - self.max_edits),
                get_length_bucket(length + self.max_edits),
            )
            buckets = array_union(array(get_length_bucket(length)), nearby_buckets)
            return when(
                length >= self.min_length,
                flatten(
                    transform(buckets, lambda bucket: build_bucket_keys(length, bucket))
                ),
            )

        return bind(F.length(line), build_all_keys)


def _split(text: Column | str) -> Column:
    return split(text, "\n")


def _explode_line_occurrences(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the position (``place``), 128-bit ``digest`` and ``probes`` of each non-blank line, without its text."""
    lines = texts.select(
        "key", posexplode(_split("text")).alias("number", "line")
    ).filter(col("line").rlike(r"\S"))
    return lines.select(
        struct("key", "number").alias("place"),
        unhex(substring(sha2("line", 256), 1, 32)).alias("digest"),
        match.probes(col("line")).alias("probes"),
    )


def _find_shared_probes(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Explode ``probes`` and keep shared, indexed keys. ``filed`` flags index entries; ``lines`` is the key's count."""
    entries = lines.select("*", posexplode("probes").alias("rank", "probe"))
    entries = entries.withColumn("filed", col("rank") < match.segments).drop(
        "probes", "rank"
    )
    probe_stats = entries.groupBy("probe").agg(
        count("*").alias("lines"), bool_or("filed").alias("indexed")
    )
    return join_without_broadcast(
        entries,
        weigh(probe_stats.filter("lines > 1 AND indexed").drop("indexed")),
        "probe",
    )


def _fetch_lines(texts: DataFrame, shared_probes: DataFrame) -> DataFrame:
    """Fetch the ``line`` at each candidate ``place``, with its ``length``, ``sketch`` and shared probes as ``keys``."""
    candidates = shared_probes.groupBy("place").agg(
        collect_list(struct("probe", "filed", "lines")).alias("keys")
    )
    requests = candidates.groupBy("place.key").agg(
        collect_list(struct("place", "keys")).alias("requests")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "requests",
            lambda request: request.withField(
                "line", lines[request["place"]["number"]]
            ),
        )

    fetched = join_without_broadcast(texts, weigh(requests), "key").select(
        inline(bind(_split("text"), attach_lines))
    )
    return fetched.withColumns(
        {"length": F.length("line"), "sketch": bigram_sketch(col("line"))}
    )


def _split_hot_keys(entries: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Re-key the lines of each hot key, skipping the median prefix and suffix they share with a sample line."""
    hot_entries = entries.filter(col("lines") > match.crowd_lines)
    if hot_entries.isEmpty():
        return entries
    samples = weigh(
        hot_entries.groupBy("probe").agg(
            min_by("line", xxhash64("place")).alias("example")
        )
    )
    affixes = join_by_size(hot_entries, samples, "probe").select(
        "probe", common_affix_lengths(col("line"), col("example"))
    )
    median_affixes = (
        affixes.toDF("probe", "ends")
        .groupBy("probe")
        .agg(
            percentile_approx("ends.head", 0.5).alias("head"),
            percentile_approx("ends.tail", 0.5).alias("tail"),
        )
    )
    # Hot keys with the same affix lengths are split together, so a line under several of them is processed once.
    hot_lines = (
        join_by_size(hot_entries, weigh(median_affixes), "probe")
        .drop("probe", "filed", "lines")
        .distinct()
    )
    probes = match.probes(col("line"), col("head"), col("tail"), class_width=1)
    hot_lines = hot_lines.withColumn(
        "probes", transform(probes, lambda probe: xxhash64("head", "tail", probe))
    )
    rekeyed = materialize(
        _find_shared_probes(materialize(hot_lines.drop("head", "tail")), match)
    )
    return entries.filter(col("lines") <= match.crowd_lines).unionByName(rekeyed)


def _with_earlier_match(entries: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of an earlier indexed line.

    The semi-join stops at the first match, so pairs are never materialized. Frequent keys are salted across a
    square grid of tiles, and the sketch prefilter rejects most comparisons within a tile.
    """
    tiles_per_side = ceil(col("lines") / match.tile_lines)
    salt = pmod(xxhash64("place"), tiles_per_side)
    all_salts = explode(sequence(lit(0), tiles_per_side - 1))
    probe_side = entries.select(
        "*", salt.alias("across"), all_salts.alias("down")
    ).alias("a")
    index_side = (
        entries.filter("filed")
        .select("*", all_salts.alias("across"), salt.alias("down"))
        .alias("b")
    )
    is_candidate = expr(
        f"bit_count(a.sketch ^ b.sketch) <= {SKETCH_BITS_PER_EDIT * match.max_edits}"
        f" AND abs(a.length - b.length) <= {match.max_edits} AND b.place < a.place"
    )
    is_match = when(
        is_candidate, within_edits(col("a.line"), col("b.line"), match.max_edits)
    )
    same_tile = expr("a.probe = b.probe AND a.across = b.across AND a.down = b.down")
    return probe_side.join(
        index_side.hint("merge"), same_tile & is_match, "left_semi"
    ).select("place")


def _find_duplicate_positions(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the line numbers of exact and near duplicates as ``repeated``, per document ``key``."""
    occurrences = materialize(_explode_line_occurrences(texts, match))
    distinct_lines = materialize(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            any_value("probes").alias("probes"),
        )
    )
    first_occurrences = weigh(
        distinct_lines.filter("copies > 1").select(
            "digest", col("place").alias("first")
        )
    )
    exact_duplicates = (
        join_without_broadcast(occurrences.drop("probes"), first_occurrences, "digest")
        .filter("place > first")
        .select("place")
    )
    candidates = materialize(
        _fetch_lines(
            texts, _find_shared_probes(distinct_lines.select("place", "probes"), match)
        )
    )
    entries = candidates.select("place", "line", "length", "sketch", inline("keys"))
    near_duplicates = _with_earlier_match(_split_hot_keys(entries, match), match)
    return (
        exact_duplicates.unionByName(near_duplicates)
        .groupBy("place.key")
        .agg(collect_set("place.number").alias("repeated"))
    )


def remove_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier one, ordered by ``doc_id`` and then line number.

    Lines are split on line feeds and compared against the input, so the earlier line may itself be removed. Blank
    lines are kept. Returns all rows and columns plus ``n_lines`` and ``n_removed``, overwriting any columns with those
    names. A null text stays null and has no lines. Null ids sort first, distinct texts with the same id are ordered
    by hash, and rows with the same id and text count as one document and get the same result.
    """
    decisions = materialize_stage(
        docs.sparkSession, lambda: _find_duplicate_positions(keyed_texts(docs), match)
    )

    def drop_repeated(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "repeated")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    text = col("doc.text")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_documents(
        join_decisions(docs, decisions),
        text=when(isnull("repeated"), text).otherwise(
            bind(_split(text), drop_repeated)
        ),
        n_lines=zeroifnull(newline_count + 1).cast("bigint"),
        n_removed=zeroifnull(array_size("repeated")).cast("bigint"),
    )
