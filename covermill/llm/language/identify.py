"""Train the byte-level network on a bounded sample of labelled documents, and run inference on full texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    octet_length,
    sequence,
    substring,
    when,
    xxhash64,
)

from covermill.llm.language.network import (
    PADDING,
    ByteNetwork,
    NetworkShape,
    train_network,
)
from covermill.llm.staging import join_by_size
from covermill.llm.tasks import flatten_bytes, concat_ranges, make_text_udf, utf8
from covermill.sizing import limit_fan_in, weigh

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "language string, score double"
_WINDOWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` and their classifier. ``network`` is None if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by their byte length."""
        scores = np.zeros((len(texts), len(self.languages)))
        if not self.network:
            return scores
        window_size = self.network.shape.window
        data, offsets = flatten_bytes(texts)
        all_windows = sliding_window_view(
            np.append(data, np.full(window_size, PADDING, np.uint8)), window_size
        )
        lengths = np.diff(offsets)
        counts = -(-lengths // window_size)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = offsets[text_idx] + window_size * concat_ranges(
            np.zeros_like(counts), counts
        )
        for i in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch_text_idx = text_idx[i : i + _WINDOWS_PER_BATCH]
            batch_starts = starts[i : i + _WINDOWS_PER_BATCH]
            valid_lengths = np.minimum(
                offsets[batch_text_idx + 1] - batch_starts, window_size
            )[:, None]
            windows = np.where(
                np.arange(window_size) < valid_lengths,
                all_windows[batch_starts],
                PADDING,
            )
            np.add.at(
                scores,
                batch_text_idx,
                self.network.probabilities(windows) * valid_lengths,
            )
        return scores / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely ``language`` of each byte string, with its mean probability as ``score``."""
        scores = np.column_stack([np.zeros(len(texts)), self._shares(texts)])
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, scores.max(axis=1).clip(0, 1)], ["language", "score"]
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 16_384,
    shape: NetworkShape = NetworkShape(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_windows`` windows sampled across the texts.

    The sample is stratified: each language gets about the same number of windows, if it has enough. Sampling uses
    content hashes, so it is independent of ids and row order. Rows with no language or no letters are ignored.
    """
    texts = labelled_docs.filter(isnotnull("lang") & _has_letter()).select(
        "lang", utf8("text").alias("text")
    )
    last_start = octet_length("text") - 1
    window_counts = weigh(
        texts.groupBy("lang").agg(
            F.sum(floor(last_start / shape.window) + 1).alias("supply")
        )
    )
    starts = explode(sequence(lit(0), last_start, lit(shape.window))).alias("start")
    windows = join_by_size(texts, window_counts, "lang").select("*", starts)
    windows = windows.select(
        "lang",
        "supply",
        substring("text", col("start") + 1, shape.window).alias("window"),
    )
    # Each language has about n sampling keys below n, so keys above twice the sample size are almost never selected.
    keyed = windows.withColumn(
        "ticket", (xxhash64("window") / 2.0**64 + 0.5) * col("supply")
    )
    candidates = (
        keyed.filter(col("ticket") <= 2 * max_windows)
        .select("ticket", "lang", "window")
        .distinct()
    )
    sample = (
        limit_fan_in(candidates)
        .orderBy("ticket", "lang", "window")
        .limit(max_windows)
        .collect()
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    padded = b"".join(
        bytes(row.window).ljust(shape.window, bytes([PADDING])) for row in sample
    )
    network = train_network(
        np.frombuffer(padded, np.uint8).reshape(-1, shape.window), labels, shape
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` and no other column.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. All rows, including duplicates, and all columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are overwritten. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )
    predictions = docs.withColumn(
        "lang_pred", predict(utf8(when(_has_letter(), col("text"))))
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )
