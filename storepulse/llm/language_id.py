"""Language identification by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams.  Embeddings
and softmax weights are trained together by stochastic gradient descent.  As
both layers are linear, prediction needs only their product: one small table
with a value per n-gram bucket and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
# Labelled texts used per language: a bound of the training only.
TEXTS_PER_LANGUAGE = 1500
MOST_LANGUAGES = 1000
# Share of the calibration texts that rejection may lose.
LOST_SHARE = 0.001
CHUNK_BYTES = 1 << 20

# Letters in lower case; other ASCII bytes all become one gap.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[:65] = 32
FOLD[65:91] += 32
FOLD[91:97] = 32
FOLD[123:128] = 32


def ngram_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three-byte subword at each position, and which positions count.

    Subwords may touch a word's edges but never reach over a gap.
    """
    c = FOLD[data]
    a, b, d = c[:-2], c[1:-1], c[2:]
    grams = a | (b << 8) | (d << 16)
    return (grams * np.uint32(2654435761)) >> np.uint32(17), b != 32


@dataclass
class LanguageModel:
    """``table`` holds each bucket's logits, ``rejected_below`` the calibrated score limit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    rejected_below: float = 0.0

    def mean_logits(self, texts: list[str]) -> np.ndarray:
        """One row per text: the mean over all its subwords, whatever its length."""
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        encoded = [t.encode("utf-8", "replace") for t in texts]
        first = 0
        while first < len(encoded):
            last, size = first, 0
            while last < len(encoded) and (last == first or size + len(encoded[last]) < CHUNK_BYTES):
                size += len(encoded[last]) + 2
                last += 1
            data = np.frombuffer(b" " + b"  ".join(encoded[first:last]) + b"  ", np.uint8)
            starts = np.concatenate([[0], np.cumsum([len(e) + 2 for e in encoded[first : last - 1]])]).astype(np.int64)
            bucket, used = ngram_buckets(data)
            count[first:last] = np.add.reduceat(used, starts, dtype=np.int64)
            for k in range(len(self.languages)):
                total[first:last, k] = np.add.reduceat(self.table[k][bucket] * used, starts, dtype=np.float64)
            first = last
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return softmax(self.mean_logits(texts) * self.scale)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of a whole text, and how often each occurs."""
    bucket, used = ngram_buckets(np.frombuffer(f" {text}  ".encode("utf-8", "replace"), np.uint8))
    found, n = np.unique(bucket[used], return_counts=True)
    return found.astype(np.uint16), n.astype(np.uint32)


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    return train_on_counts([subword_counts(t) for t in texts], labels)


def train_on_counts(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dim: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7
) -> LanguageModel:
    """Fit on four fifths of the texts; calibrate scores and rejection on the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    held = order[: len(order) // 5]
    fit = order[len(order) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, dim))
    weight = rng.normal(0, 0.1, (dim, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(fit):
            bucket, n = bags[i]
            share = n / max(1, n.sum())
            mean = share @ embed[bucket]
            error = softmax((mean @ weight + bias)[None])[0]
            error[y[i]] -= 1
            back = weight @ error
            weight -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Shares are small numbers; the factor lets embeddings move as fast as weights.
            embed[bucket] -= step * 20 * share[:, None] * back
    model = LanguageModel(languages, np.ascontiguousarray((embed @ weight).T.astype(np.float32)), bias)
    if len(held):
        logits = np.array([model.table[:, b] @ (n / max(1, n.sum())) + bias for b, n in (bags[i] for i in held)])
        loss = {s: -np.log(softmax(logits * s)[np.arange(len(held)), y[held]] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 4)}
        model.scale = float(min(loss, key=loss.get))
        best = softmax(logits * model.scale).max(axis=1)
        # Half of the lowest score that a calibration text of a known language may need.
        model.rejected_below = float(np.quantile(best, LOST_SHARE) * 0.5 + 0.5 / len(languages))
    return model


COUNTS = T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())])


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train on up to ``per_language`` different labelled texts of each language, chosen by hash.

    Whole texts are counted in Spark's tasks; only their subword counts are gathered.
    More than ``MOST_LANGUAGES`` labels raise an error: the model has a column for each.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    # A hash range first thins the rows evenly, so that no language is gathered whole.
    # Copies share their hash, so it is different texts that count.
    different = labelled.groupBy(lang_col).agg(F.approx_count_distinct(F.xxhash64(text_col)))
    n = {r[0]: r[1] for r in different.limit(MOST_LANGUAGES + 1).collect()}
    if len(n) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MOST_LANGUAGES} values")
    keep = F.lit(False)
    for lang, texts in n.items():
        share = min(1.0, 1.5 * per_language / texts)
        keep = keep | ((F.col(lang_col) == lang) & (F.pmod(F.xxhash64(text_col, F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    taken: dict[str, int] = {}
    bags, labels = [], []
    chosen = labelled.where(keep).select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))

    def start():
        def work(column: pa.Array) -> list[pa.Array]:
            counted = [subword_counts(t.as_py()) for t in column]
            return [pa.array([c[i].tobytes() for c in counted], pa.binary()) for i in (0, 1)]

        return work

    counts = append_columns(chosen, ["text"], COUNTS, start).drop("text").distinct()
    for r in counts.orderBy("h", "lang", "buckets").toLocalIterator():
        if taken.get(r[0], 0) < per_language:
            taken[r[0]] = taken.get(r[0], 0) + 1
            bags.append((np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["counts"], np.uint32)))
            labels.append(r[0])
    return train_on_counts(bags, labels)


RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred``, its calibrated ``score`` and whether the text is ``rejected``.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0 and is rejected; a rejected text with letters keeps its likeliest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        m = LanguageModel(**shared.value)

        def work(column: pa.Array) -> list[pa.Array]:
            texts = [t if has_letter(t) else None for t in column.to_pylist()]
            known = [i for i, t in enumerate(texts) if t is not None]
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                p = m.probabilities([texts[i] for i in known])
                for i, k in zip(known, p.argmax(axis=1), strict=True):
                    lang[i] = m.languages[k]
                score[known] = p.max(axis=1)
            return [pa.array(lang), pa.array(score), pa.array((score < m.rejected_below) | (score == 0))]

        return work

    return append_columns(docs, [text_col], RESULT, start)


def held_out(key: Column) -> Column:
    """Rows whose labels training never sees: a quarter, by a checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, with a quarter held out for measuring accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(training_rows(docs))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"
    )
