"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier on hashed
three-byte sequences tells the languages with a 1 from those with a 0. A text gets
the language whose codeword its bits come nearest to, where each bit's loss weighs
as much as the bit proved reliable. Codewords differ in many bits, so a few wrong
ones are corrected, and a text about as near to a second codeword is ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table

UNDETERMINED = "und"

# The classifiers learn from about this many texts, as many of each language and drawn
# evenly from all labelled ones of up to so many characters. Of a column with more
# languages, which is a dirty one, the most frequent are learned.
LEARNED_TEXTS = 2_000
LEARNED_TEXT_CHARS = 20_000
MOST_LANGUAGES = 100

AMBIGUOUS_BELOW = 0.6
FEATURES = 1 << 14
RESULT = "language string, score double, ambiguous boolean"

_LETTER = re.compile(r"[^\W\d_]")
# Letters (A-Z, a-z and all bytes of other characters) stay, the rest parts words.
_KEPT = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """How often each hashed three-byte sequence stands in the lower-cased words."""
    line = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_KEPT).split()) + b" "
    data = np.frombuffer(line, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES)
    code = data[:-2] * np.uint32(65_536) + data[1:-1] * np.uint32(256) + data[2:]
    return np.bincount((code * np.uint32(2_654_435_761)) >> np.uint32(18), minlength=FEATURES).astype(float)


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, any two of which differ in half of the columns of a
    Hadamard matrix; columns that are equal for all rows are left out."""
    code = np.ones((1, 1))
    while len(code) < max(8, 2 * n):
        code = np.block([[code, code], [code, -code]])
    rows = code[1 : n + 1]
    return rows[:, np.abs(rows.sum(axis=0)) < n] if n > 1 else np.zeros((n, 0))


@dataclass
class LanguageModel:
    """Predicts one of ``languages`` from the bits' classifiers."""

    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # of each bit, from its accuracy on the learned texts

    def outputs(self, counts: np.ndarray) -> np.ndarray:
        """Mean evidence for each bit over the text's sequences."""
        return counts @ self.weights / max(1.0, counts.sum())

    def predict(self, text: str | None) -> tuple[str | None, float, bool]:
        """Language, score (0 to 1) and whether a second language is about as near. Of
        languages that are equally near, the first in alphabetical order is taken. A text
        without letters is ``und``; with no language learned, others are null."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        if not self.languages:
            return None, 0.0, True
        margins = self.code * self.outputs(features(text)) * 4
        loss = (np.logaddexp(0, -margins) * self.trust).sum(axis=1)
        nearness = np.exp(loss.min() - loss)
        best = int(nearness.argmax())
        score = float(nearness[best] / nearness.sum())
        return self.languages[best], score, score < AMBIGUOUS_BELOW


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn the classifiers; all languages weigh the same. Besides the texts this holds a
    row of counts for each language, however many texts there are."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0))
    code = codewords(len(languages))
    of = [languages.index(x) for x in labels]
    shares = np.full((len(languages), FEATURES), 0.5)
    for text, i in zip(texts, of):
        shares[i] += features(text)
    shares /= shares.sum(axis=1, keepdims=True)
    one, zero = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log(one.T @ shares / one.sum(axis=0)[:, None]) - np.log(zero.T @ shares / zero.sum(axis=0)[:, None])
    model = LanguageModel(languages, code, weights.T, np.ones(code.shape[1]))
    right = np.zeros(code.shape[1])
    for text, i in zip(texts, of):
        right += np.sign(model.outputs(features(text))) == code[i]
    accuracy = np.clip(right / len(of), 0.51, 0.999)
    model.trust = np.log(accuracy / (1 - accuracy))
    return model


def learn(labelled: DataFrame, texts: int = LEARNED_TEXTS, most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """A model from rows with text and lang, of which an even sample is read."""
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.where(F.length("text") <= LEARNED_TEXT_CHARS)
    sizes = rows.groupBy("lang").count().orderBy(F.col("count").desc(), "lang").limit(most_languages).collect()
    shares = {r.lang: min(1.0, texts / len(sizes) / r["count"]) for r in sizes}
    sample = rows.sampleBy("lang", shares, seed=7).collect() if shares else []
    return fit([r.text for r in sample], [r.lang for r in sample])


def held_out() -> Column:
    """Whether a document is kept for tests: a quarter of them by a checksum of doc_id,
    and those without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def identify(model: LanguageModel, text: str = "text") -> Column:
    """A struct of language, score and ambiguous for column ``text``. Spark computes it once
    for each row, also where a filter and the result both need it."""

    @F.pandas_udf(RESULT)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["language", "score", "ambiguous"])

    # Spark may repeat a deterministic function in the filter, with a second Python worker.
    return predicted.asNondeterministic()(F.col(text))


def document_languages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred, score and ambiguous. Learned from
    the labelled documents that are not held out; predicted from the text alone. Null
    texts and texts without letters are ``und``."""
    model = learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return document_languages(read_table(spark, tables_dir, "documents"))
