"""Queries that run the corpus operators on the stored tables with production parameters.

Each query takes a Spark session and the tables directory, and returns per-row results. Large outputs are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size

from covermill.llm.exact_dedup import exact_duplicates
from covermill.llm.html.extraction import extract_main_text, train_on_markup
from covermill.llm.jaccard.join import near_duplicate_groups
from covermill.llm.language.identify import identify_language, train_language_model
from covermill.llm.lines.dedup import remove_repeated_lines
from covermill.llm.repeats.dedup import mark_repeats, remove_spans
from covermill.llm.tasks import repartition_single_file, utf8
from covermill.llm.tokens.bpe import Vocabulary, round_trip
from covermill.llm.tokens.packing import pack
from covermill.llm.tokens.pieces import FileTokenizer, token_pieces
from covermill.llm.tokens.word_cache import TOKEN_ID, vocabulary_path
from covermill.llm.top_k import top_k
from covermill.llm.url_filter import Rule, judge_urls
from covermill.sources.tables import table_path

SEQUENCE_LENGTH, END_OF_DOCUMENT = 1024, 2

MIN_PASSAGE_WORDS = 51

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicates(read_corpus_table(spark, tables_dir))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, using a model further trained on a sample of pages labelled by their markup."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    model = train_on_markup(pages)
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the lines of each document that duplicate an earlier line, exactly or within two edits."""
    return remove_repeated_lines(
        read_corpus_table(spark, tables_dir).select("doc_id", "text")
    )


def document_token_digests(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(
        vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return round_trip(
        repartition_single_file(read_corpus_table(spark, tables_dir)), vocabulary
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by inner product, quantizing components to 1/256."""
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = read_corpus_table(spark, tables_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's host and path, its best-matching rule in :data:`URL_RULES`, and whether it is allowed."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    tokenizer = FileTokenizer(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    chunks = token_pieces(
        repartition_single_file(docs), tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`sequence_layout` of all documents."""
    return sequence_layout(read_corpus_table(spark, tables_dir), tokenizer_dir)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeats of at least 400 bytes, with a digest of the remainder.

    ``n_removed_with_passages`` also counts the bytes of repeated passages of over 50 words, which may be shorter.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return expr(
            f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
        )

    docs = read_corpus_table(spark, tables_dir).select("doc_id", "text")
    return mark_repeats(
        docs, min_words=MIN_PASSAGE_WORDS, united_as="with_passages"
    ).select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(remove_spans(col("text"), col("spans")), 256).alias("kept_sha256"),
        sum_span_lengths("with_passages").alias("n_removed_with_passages"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at a Jaccard threshold of 80% over five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, tables_dir)).drop(
        "representative_id"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, tables_dir)
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 4 <=> 2"))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(repartition_single_file(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
