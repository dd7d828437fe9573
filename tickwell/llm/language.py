"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.llm.samples import bounded_sample
from tickwell.llm.text import slices_by_size, sums_between

UNDETERMINED = "und"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and their log-probabilities per hashed n-gram (bucket 0 is never scored)."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray


def _grams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each 1-, 2- and 3-gram that ends at each character (0: none), the
    texts' bounds, and how many letters each text has. Whatever is no letter reads as a space."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    texts = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), "\n")  # keeps n-grams within a text
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.zeros(0x110000, bool)
    seen[chars] = True
    letter = np.zeros(0x110000, bool)
    for code in np.flatnonzero(seen):
        letter[code] = unicodedata.category(chr(code))[0] == "L"
    is_letter = letter[chars]
    chars = np.where(is_letter, chars, 32).astype(np.uint32)
    ids = np.zeros((3, len(chars)), np.int32)
    key, useful = np.zeros(len(chars), np.uint32), np.zeros(len(chars), bool)
    for back in range(3):
        earlier = np.full(len(chars), 32, np.uint32)
        earlier[back:] = chars[: len(chars) - back]
        useful[back:] |= is_letter[: len(chars) - back]
        key = (key + earlier + np.uint32(back + 1)) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        ids[back] = np.where(useful, 1 + key % np.uint32(buckets - 1), 0)
    return ids, bounds, sums_between(is_letter.astype(np.int64), bounds)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    per_language: int = 4000,
    max_languages: int = 256,
    buckets: int = 1 << 16,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Learns from whole texts of a bounded sample of rows.

    At most about ``per_language`` rows of each of the ``max_languages`` most
    frequent languages are used. Rows without text or language teach nothing;
    with no such rows at all, the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(rows, "lang", per_language, max_languages).select("text", "lang").repartition(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows_of: dict[str, int] = {}
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            langs = np.array(part.column("lang").to_pylist(), object)
            ids, bounds, _ = _grams(part.column("text"), buckets)
            for lang in set(langs):
                of = np.repeat(langs == lang, np.diff(bounds))
                found = np.bincount(ids[:, of].ravel(), minlength=buckets)
                totals[lang] = totals.get(lang, 0) + found
                rows_of[lang] = rows_of.get(lang, 0) + int((langs == lang).sum())
        for lang, found in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "n": pa.array([rows_of[lang]], pa.int64()), "counts": [found.astype("<i8").tobytes()]})

    totals: dict[str, np.ndarray] = {}
    rows_of: dict[str, int] = {}
    for lang, n, counts in sample.mapInArrow(count, "lang string, n long, counts binary").toLocalIterator():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, "<i8")
        rows_of[lang] = rows_of.get(lang, 0) + n
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, buckets), np.float32))
    counts = np.array([totals[x] for x in languages], np.float64)
    counts[:, 0] = 0
    smoothed = counts + smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_probs[:, 0] = 0
    n = np.array([rows_of[x] for x in languages], np.float64)
    return LanguageModel(languages, np.log(n / n.sum()), log_probs.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Adds the language of every whole text and the probability given to it.

    A text that is null or has no letter, and any text if the model knows no
    language, gets ``und`` and 0. Every row is kept with its other columns; a
    column named like a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.log_probs))
    kept = [c for c in docs.columns if c not in (lang_col, score_col)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*rows.schema.fields, T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for part in slices_by_size(batches, text_col, _SLICE_BYTES):
            n = part.num_rows
            if known.languages:
                ids, bounds, letters = _grams(part.column(text_col), known.log_probs.shape[1])
                fit = np.empty((n, len(known.languages)))
                for k, table in enumerate(known.log_probs):
                    fit[:, k] = known.priors[k] + sum(sums_between(table[x].astype(np.float64), bounds) for x in ids)
                best = fit.argmax(axis=1)
                sure = 1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1)
                found = [known.languages[b] if has else UNDETERMINED for b, has in zip(best, letters > 0, strict=True)]
                sure = np.where(letters > 0, sure, 0.0)
            else:
                found, sure = [UNDETERMINED] * n, np.zeros(n)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())], [*kept, lang_col, score_col])

    return rows.mapInArrow(score, schema)
