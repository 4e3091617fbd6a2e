"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed letter n-grams. Each language
is described by several centroids (clusters of its labelled texts); a text
takes the language of the centroid with the greatest cosine, and is rejected
when even that one is farther than labelled texts of that language and length
are from centroids learned without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents

UNKNOWN = "und"
DIMENSIONS = 4096
CLUSTERS = 4
#: The model is fitted on about this many labelled texts, dealt evenly over the languages.
SAMPLE_ROWS = 4000
#: Labelled texts are left out of the fit in this many turns to see how far clean texts lie.
FOLDS = 4
#: A text is rejected below this share of the cosine that all but LOW_QUANTILE of them reach.
LOW_QUANTILE, MARGIN = 0.001, 0.8
#: Left-out texts of a language that a bound is drawn from, and those without which there is none.
BOUND_ROWS, LEAST_ROWS = 100, 20
#: Texts are told apart by length in so many doublings, as short ones have lesser cosines.
LENGTHS = 32

#: Texts that are compared with the centroids at once.
BATCH_ROWS = 256

_IS_LETTER = np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters of a text, each run of other
    characters as one space, and a space at both ends; empty without letters."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _IS_LETTER[chars]
    if not letter.any():
        return chars[:0]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[letter.argmax() - 1] = True
    return np.where(letter, chars, np.uint32(32))[kept]


def ngram_counts(chars: np.ndarray) -> np.ndarray:
    """Counts of the hashed 1-, 2- and 3-grams of the ``letters`` of a text."""
    if not len(chars):
        return np.zeros(DIMENSIONS, np.int64)
    one = chars * np.uint32(0x9E3779B1)
    two = one[:-1] ^ (chars[1:] * np.uint32(0x85EBCA77) + np.uint32(0x27D4EB2F))
    three = two[:-1] * np.uint32(5) ^ (chars[2:] * np.uint32(0xC2B2AE3D))
    grams = np.concatenate([one, two, three])
    return np.bincount((grams ^ (grams >> np.uint32(15))) % np.uint32(DIMENSIONS), minlength=DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Doublings of the number of n-grams in each row of counts."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, LENGTHS - 1)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    weights: np.ndarray
    centroids: np.ndarray
    bounds: np.ndarray  # least cosine by centroid and ``_length_class``

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, cosine (0 to 1) and whether the text is rejected."""
        parts = [self._predict(texts.iloc[at : at + BATCH_ROWS]) for at in range(0, max(len(texts), 1), BATCH_ROWS)]
        return pd.concat(parts, ignore_index=True)

    def _predict(self, texts: pd.Series) -> pd.DataFrame:
        counts = np.array([ngram_counts(letters(text)) for text in texts], np.float32).reshape(-1, DIMENSIONS)
        blank = ~counts.any(axis=1)
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": blank})
        # Unlike a matrix product, einsum starts no threads beside the other tasks.
        cosines = np.einsum("ik,jk->ij", _unit(np.log1p(counts) * self.weights), self.centroids)
        best = cosines.argmax(axis=1)
        score = np.where(blank, 0.0, np.clip(cosines.max(axis=1), 0, 1).astype(np.float64))
        return pd.DataFrame({"lang_pred": np.where(blank, UNKNOWN, np.array(self.languages, object)[best]),
                             "score": score, "rejected": blank | (score < self.bounds[best, _length_class(counts)])})


def _clusters(rows: np.ndarray, count: int) -> np.ndarray:
    """Centroids of spherical k-means, started from texts far from each other."""
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(rows)):
        farthest = (rows @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, rows[farthest]])
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(rows[nearest == k].mean(axis=0, keepdims=True)) if (nearest == k).any()
                               else centroids[k : k + 1] for k in range(len(centroids))])
    return centroids


def _counts(packed: np.ndarray) -> np.ndarray:
    """One row of n-gram counts for each text of the sample that is named."""
    return np.array([np.frombuffer(decompress(x), "<u4") for x in packed], np.float32).reshape(-1, DIMENSIONS)


def _fit(packed: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Weights of the n-grams, and the centroids of each language. The counts
    of one language at a time are unpacked."""
    languages = sorted(set(labels.tolist()))
    texts_with = sum(np.count_nonzero(_counts(packed[labels == lang]), axis=0) for lang in languages)
    weights = (np.log((1 + len(packed)) / (1 + texts_with)) + 1).astype(np.float32)
    return weights, {lang: _clusters(_unit(np.log1p(_counts(packed[labels == lang])) * weights), CLUSTERS) for lang in languages}


def _least_cosines(cosines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bound for each length class, from texts of that class and, where
    they are few, the next shorter ones; 0 where too few texts tell."""
    order, bounds = np.argsort(lengths, kind="stable"), np.zeros(LENGTHS)
    for length in range(LENGTHS):
        start, end = np.searchsorted(lengths[order], [length, length + 1])
        near = cosines[order[max(0, min(start, end - BOUND_ROWS)) : end]]
        if len(near) >= LEAST_ROWS:
            bounds[length] = MARGIN * np.quantile(near, LOW_QUANTILE)
    return bounds


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on a sample of the (doc_id, text, lang) rows with both set.

    Each language gives an equal share of the sample, or all its rows if they
    are fewer: those whose hashed doc_id lies below a bound, so the sample does
    not depend on how the rows are stored. Only its count vectors reach the
    driver.
    """
    sizes = labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()
    share = max(1, sample_rows // max(1, len(sizes)))
    bounds = labelled.sparkSession.createDataFrame([(r["lang"], share / r["count"]) for r in sizes],
                                                   "lang string, bound double")

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        found = (ngram_counts(letters(t)).astype("<u4") for t in texts)
        return pd.Series([compress(x.tobytes(), 1) if x.any() else b"" for x in found], dtype=object)

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = (labelled.join(F.broadcast(bounds), "lang").where((place < F.col("bound")) & F.col("text").isNotNull())
              .select("lang", "doc_id", counts("text").alias("counts")).collect())
    sample = sorted(r for r in sample if r["counts"])
    if not sample:
        return LanguageModel([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32),
                             np.zeros((0, LENGTHS)))
    labels, packed = np.array([r["lang"] for r in sample]), np.array([r["counts"] for r in sample], object)
    turn, cosines, lengths = np.arange(len(packed)) % FOLDS, np.full(len(packed), np.nan), np.zeros(len(packed), int)
    for k in range(FOLDS):
        weights, centroids = _fit(packed[turn != k], labels[turn != k])
        for lang in sorted(set(labels[turn == k].tolist())):
            left_out = (turn == k) & (labels == lang)
            counted = _counts(packed[left_out])
            lengths[left_out] = _length_class(counted)
            if lang in centroids:
                cosines[left_out] = (_unit(np.log1p(counted) * weights) @ centroids[lang].T).max(axis=1)
    weights, centroids = _fit(packed, labels)
    known = ~np.isnan(cosines)
    bounds = {lang: _least_cosines(cosines[known & (labels == lang)], lengths[known & (labels == lang)]) for lang in centroids}
    names = [lang for lang, c in centroids.items() for _ in c]
    return LanguageModel(names, weights, np.vstack(list(centroids.values())), np.array([bounds[lang] for lang in names]))


def prediction(model: LanguageModel, text: Column | str) -> Column:
    """A struct of lang_pred, score and rejected for a text column."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(model.predict, batches)

    return predict(text)


def held_out() -> Column:
    """A fixed quarter of the documents that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_recognised(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are null, hold no letter, or are far from
    every language learned from the labelled rows. With no labelled row, every
    text with a letter stays."""
    model = fit_language_model(docs.where(~F.coalesce(held_out(), F.lit(True))))
    return (docs.withColumn("_language", prediction(model, "text"))
            .where("NOT _language.rejected").select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out rows marked."""
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), prediction(model, "text").alias("p"))
            .select("doc_id", "held_out", "p.*"))
