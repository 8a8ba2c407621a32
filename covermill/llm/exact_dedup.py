"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Each text is split at boundaries that depend only on its content. Every distinct chunk gets an ID that is
checked against its bytes for collisions, and a document's recipe is the ordered list of its chunk IDs.
Two texts are equal if and only if their recipes are equal. Chunks are shuffled once, after map-side
deduplication; full documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from covermill.llm.staging import bind, join_by_size, materialize_stage
from covermill.sizing import weigh
from covermill.workspace import materialize

# A clause ends at a period or newline, or after 2,048 characters.
_CLAUSE_PATTERN = r"[^.。\n]{1,2048}+[.。\n]?|[.。\n]"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking. None of them affect the deduplication result.

    A chunk ends after a clause whose hash is a multiple of ``mean_clauses``, or after ``max_clauses`` clauses.
    Chunk IDs are based on a hash of ``hash_bits`` bits.
    """

    mean_clauses: int = 32
    max_clauses: int = 256
    hash_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into an array of chunks that concatenate back to the original."""

        def split_segment(clauses: Column, first: Column, last: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                return array_join(
                    F.slice(
                        clauses, start, least(last - start + 1, lit(self.max_clauses))
                    ),
                    "",
                )

            return transform(sequence(first, last, lit(self.max_clauses)), build_chunk)

        def group_clauses(clauses: Column) -> Column:
            def is_boundary(pos: Column) -> Column:
                return (pos == size(clauses)) | (
                    F.hash(element_at(clauses, pos)) % self.mean_clauses == 0
                )

            def split_at_boundaries(ends: Column) -> Column:
                return transform(
                    ends,
                    lambda end, i: split_segment(
                        clauses, zeroifnull(get(ends, i - 1)) + 1, end
                    ),
                )

            return flatten(
                bind(
                    F.filter(transform(clauses, lambda _, i: i + 1), is_boundary),
                    split_at_boundaries,
                )
            )

        return bind(regexp_extract_all(text, lit(_CLAUSE_PATTERN), 0), group_clauses)

    def hash(self, chunk: Column) -> Column:
        """Compute the truncated hash that forms the first part of a chunk ID."""
        return shiftright(xxhash64(chunk), 64 - self.hash_bits)


def _resolve_hash_collisions(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Number the distinct chunks that share a hash. This number is the second part of the chunk ID.

    Returns ``variants``, a sorted array of (position, number), for the few texts that contain a colliding chunk.
    """
    chunks = texts.select(
        "text_sha256",
        posexplode(chunking.chunks(col("text"))).alias("position", "chunk"),
    )
    chunks = chunks.withColumn("hash", chunking.hash(col("chunk")))
    colliding_hashes = weigh(
        chunks.select("hash", "chunk")
        .distinct()
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    colliding_chunks = join_by_size(
        chunks, colliding_hashes, "hash", "left_semi"
    ).distinct()
    distinct_chunks = colliding_chunks.select("hash", "chunk").distinct()
    numbered = distinct_chunks.withColumn(
        "number", row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    )
    return (
        join_by_size(colliding_chunks, weigh(numbered), ["hash", "chunk"])
        .groupBy("text_sha256")
        .agg(array_sort(collect_list(struct("position", "number"))).alias("variants"))
    )


def chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``recipe`` for each document. Only identical texts share a recipe."""
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), sha2(text, 256).alias("text_sha256")
    )
    hashes = transform(chunking.chunks(col("text")), lambda chunk: chunking.hash(chunk))
    hashed_docs = texts.select("doc_id", "text_sha256", hashes.alias("hashes"))
    variants = materialize_stage(
        docs.sparkSession, lambda: _resolve_hash_collisions(texts, chunking)
    )
    docs_with_variants = join_by_size(hashed_docs, variants, "text_sha256", "left")
    return docs_with_variants.select(
        "doc_id", "text_sha256", struct("hashes", "variants").alias("recipe")
    )


def exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group ``docs`` by identical ``text`` and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null text is treated as an empty string, and null IDs sort lowest. Duplicate rows are counted individually,
    and exactly one row per group is ``kept``, even when IDs tie. Other columns are ignored. Empty input produces
    empty output.
    """
    recipes = materialize(
        chunk_recipes(docs, chunking).withColumn("row", monotonically_increasing_id())
    )
    groups = recipes.groupBy("recipe").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("size")
    )
    return join_by_size(
        recipes, weigh(groups.filter("size > 1")), "recipe", "left"
    ).select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce(col("keeper.row") == col("row"), lit(True)).alias("kept"),
        "text_sha256",
    )
