"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram binds the
vectors of its three letters by multiplication after permuting each according
to its place. A text bundles (adds up) its trigrams' vectors, a language
bundles its texts, and a text is given to the language whose vector has the
greatest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
LETTERS = 1021
SEED = 20240229
#: Profiles are added up as integers, so that their sums don't depend on the order of rows.
UNIT = 1 << 20

_SLICE = 4096


@cache
def _letter_numbers() -> np.ndarray:
    """For each code point 0 if it is no letter, else the number of its vector."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    return np.where(letters, points % LETTERS + 1, 0).astype(np.int64)


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of all letters (0: a word's edge), permuted for each place in a trigram."""
    vectors = np.random.default_rng(SEED).integers(0, 2, (LETTERS + 1, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def text_profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text's letter trigrams, or ``None`` if it has no letters."""
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.zeros(len(points) + 2, dtype=np.int64)
    letters[1:-1] = _letter_numbers()[points]
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    if len(letters) < 3:
        return None
    codes = (letters[:-2] << 20 | letters[1:-1] << 10 | letters[2:])[letters[1:-1] > 0]
    trigrams, counts = np.unique(codes, return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for k in range(0, len(trigrams), _SLICE):
        part = trigrams[k:k + _SLICE]
        bound = first[part >> 20] * second[part >> 10 & 1023] * third[part & 1023]
        total += counts[k:k + _SLICE].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            profile = text_profile(text.as_py())
            if profile is not None:
                sums.setdefault(label, np.zeros(DIMENSIONS, np.int64))
                sums[label] += np.rint(profile * UNIT).astype(np.int64)
    for label, total in sums.items():
        yield pa.RecordBatch.from_pydict({"label": [label], "profile": [total.tolist()]})


def learn_languages(docs: DataFrame, label_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """One unit vector per language from labelled documents; rows without a label or letters are skipped.

    The driver receives ``DIMENSIONS`` numbers per language.
    """
    labelled = docs.filter(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    sums = (labelled.mapInArrow(_bundle, "label string, profile array<long>")
            .select("label", F.posexplode("profile").alias("at", "value"))
            .groupBy("label", "at").agg(F.sum("value").alias("value")))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["label"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    return {k: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for k, v in sorted(found.items())}


def detect_language(docs: DataFrame, languages: dict[str, np.ndarray], text_col: str = "text",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """Predict each row's language from its whole text.

    Returns the columns of ``keep`` (new name to expression), ``lang_pred``
    and ``score``, the cosine with that language cut to 0..1. Texts that are
    NULL, empty or without letters get ``und`` and 0, as does every text when
    no language was learned. Among equal cosines the first name wins.
    """
    keep = keep or {}
    kept_names = list(keep)
    names = [*languages, UNKNOWN]
    vectors = np.stack([*languages.values()]) if languages else np.zeros((0, DIMENSIONS), np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for text in batch.column(batch.num_columns - 1):
                profile = text_profile(text.as_py()) if len(vectors) else None
                cosines = vectors @ profile if profile is not None else None
                best.append(int(np.argmax(cosines)) if profile is not None else len(names) - 1)
                scores.append(min(1.0, max(0.0, float(cosines[best[-1]]))) if profile is not None else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([names[k] for k in best], pa.string()), pa.array(scores, pa.float64())],
                names=[*kept_names, "lang_pred", "score"])

    rows = docs.select(*[c.alias(f"keep_{k}") for k, c in enumerate(keep.values())], F.col(text_col).alias("text"))
    schema = ", ".join([*(f"`{name}` {rows.schema[k].dataType.simpleString()}" for k, name in enumerate(keep)),
                        "lang_pred string", "score double"])
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them, by a hash of the id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages = learn_languages(docs.filter(~held_out))
    return detect_language(docs, languages, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
