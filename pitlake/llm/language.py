"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 15
ORDERS = 3
UNKNOWN = "und"
# Which characters are letters; one entry for each code of the basic plane.
LETTER = np.fromiter((chr(c).isalpha() for c in range(1 << 16)), bool, 1 << 16)


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams that end in each character of the joined texts.

    Returns (features by order and character, first character of each text,
    whether each text has a letter).  Letters are lower-cased; all other
    characters count as one and the same, so digits and marks carry no language.
    """
    lowered = [t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])[:-1]
    letters = np.where(codes < 1 << 16, LETTER[np.minimum(codes, (1 << 16) - 1)], codes >= 1 << 16)
    has = np.add.reduceat(letters, starts, dtype=np.int64) > 0
    for i in np.flatnonzero(has & (np.maximum.reduceat(codes, starts) >= 1 << 16)):
        has[i] = any(map(str.isalpha, texts[i]))  # rare: characters beyond the basic plane
    codes = np.where(letters, codes, np.uint32(0))
    found, run = [], np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        shifted = codes if not order else np.concatenate((np.zeros(order, np.uint32), codes))[: len(codes)]
        run = run * np.uint32(0x01000193) + shifted * np.uint32(0x9E3779B1) + np.uint32(order)
        found.append((run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(17))
    return np.stack(found), starts, has


def _texts(batch: pa.RecordBatch, characters: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Texts of a batch, about so many characters at a time: (index of the first, texts)."""
    first, part, size = 0, [], 0
    for i, text in enumerate(batch["text"]):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > characters:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of the labelled texts of a task, by language."""
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for first, part in _texts(batch):
            features, starts, _ = ngram_features(part)
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], features.shape[1]])):
                lang = langs[first + i]
                counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                counts[lang] += np.bincount(features[:, a:b].ravel(), minlength=FEATURES)
                rows[lang] = rows.get(lang, 0) + 1
    for lang, c in counts.items():
        at = np.flatnonzero(c)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(at) + 1), pa.string()), pa.array([-1, *at.tolist()], pa.int32()),
             pa.array([rows[lang], *c[at].tolist()], pa.int64())], ["lang", "feature", "n"])


def train(labelled: DataFrame, max_rows: int = 20_000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit the model on ``text, lang`` rows: (languages, log priors, log probabilities by feature).

    ``max_rows`` bounds the sample: with more labelled rows, a hash of the text
    picks about that many.  The counts that reach the driver are one number for
    each language and feature at most.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    total = labelled.count()
    if total > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * max_rows / total))
    counted = labelled.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts, rows = np.ones((FEATURES, len(languages))), np.ones(len(languages))
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        grams = own[own["feature"] >= 0]
        counts[grams["feature"], k] += grams["n"]
        rows[k] = own.loc[own["feature"] < 0, "n"].sum()
    return languages, np.log(rows / rows.sum()), np.log(counts / counts.sum(axis=0))


def identify(spark: SparkSession, docs: DataFrame, labelled: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Predict the language of every text; adds struct column ``language (pred, score)``.

    ``docs`` needs ``text``, and ``labelled`` (``text, lang``) is what the model
    learns from.  The prediction reads the whole text and nothing else.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    nothing is labelled.  The score is the posterior probability.
    """
    languages, prior, logs = train(labelled, max_rows)
    model = spark.sparkContext.broadcast((languages, prior, logs.astype(np.float32)))

    def predict(texts: pa.Array) -> pa.Array:
        names, prior, logs = model.value
        best, score = [], []
        for _, part in _texts(pa.RecordBatch.from_arrays([texts], ["text"])):
            features, starts, has = ngram_features(part)
            if not names:
                has[:] = False
                total = np.zeros((len(part), 1))
            else:
                total = prior + sum(np.add.reduceat(logs[f], starts, axis=0, dtype=np.float64) for f in features)
            top = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            best += [names[k] if h else UNKNOWN for k, h in zip(top, has)]
            score += np.where(has, chance, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["pred", "score"])

    return docs.withColumn("language", F.arrow_udf(predict, "pred string, score double")(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_of(spark: SparkSession, docs: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learnt from the labelled documents that are not held out.

    ``docs`` needs ``doc_id, text, lang``.  A document without an id is not held out.
    """
    seen = docs.where(~held_out(F.col("doc_id")))
    found = identify(spark, docs.select("doc_id", "text"), seen, max_rows)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.pred").alias("lang_pred"), F.col("language.score").alias("score"))
