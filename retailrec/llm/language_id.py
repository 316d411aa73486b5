"""Identify languages with a string kernel.

The kernel of two pieces of text counts the byte n-grams (n = 1 to 4) that are
present in both, normalised by how many each has. Labelled pieces serve as
Nyström landmarks: kernel values against them are the features of a
one-versus-rest kernel ridge regression. Scoring is two matrix products per
block of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailrec.llm.words import slices

PIECE = 1024  # bytes of text compared at a time
SIZES = (1, 2, 3, 4)
_BITS = 12
_BLOCK = 1024  # pieces per matrix product

# Letters are kept with A-Z in lower case; all other ASCII characters count as a blank.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:0x80] = 0x20
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass
class LanguageModel:
    """Landmark presence vectors (scaled), ridge weights, the label of each column
    and the column of the label with the most training pieces."""

    landmarks: np.ndarray
    weights: np.ndarray
    labels: list[str]
    usual: int


def presence(data: np.ndarray, offsets: np.ndarray, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row of each piece, presence matrix) for consecutive texts.

    Each text is cut into pieces of ``piece`` bytes; n-grams may reach into the
    next piece but never into the next text.
    """
    length = np.diff(offsets)
    pieces = -(-length // piece)
    rows = np.repeat(np.arange(len(length)), pieces)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[:-1][rows] + place * piece
    finish = np.minimum(begin + piece, offsets[1:][rows])
    padded = np.concatenate([_FOLD[data], np.zeros(4, dtype=np.uint8)])
    fours = np.ndarray((len(data),), dtype="<u4", buffer=padded.data, strides=(1,)) if len(data) else None
    for low in range(0, len(rows), _BLOCK):
        high = min(low + _BLOCK, len(rows))
        first, last = begin[low], finish[high - 1]
        owner = np.repeat(np.arange(high - low), finish[low:high] - begin[low:high])
        left = offsets[1:][rows[low:high]][owner] - np.arange(first, last)
        found = np.zeros((high - low, (1 << _BITS) + 1), dtype=np.float32)
        for size in SIZES:
            grams = fours[first:last] & np.uint32((1 << (8 * size)) - 1)
            codes = (grams * np.uint32(2654435761) + np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(32 - _BITS)
            found[owner, np.where(left >= size, codes, 1 << _BITS)] = 1.0
        yield rows[low:high], found[:, : 1 << _BITS]


def _scaled(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1.0))


def fit(texts: list[str], labels: list[str], n_landmarks: int = 128, ridge: float = 0.1) -> LanguageModel | None:
    """Fit the kernel ridge regression on short labelled texts."""
    if not texts:
        return None
    encoded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64)
    blocks = list(presence(np.frombuffer(b"".join(encoded), dtype=np.uint8), offsets))
    rows = np.concatenate([r for r, _ in blocks])
    found = _scaled(np.concatenate([f for _, f in blocks]))
    names = sorted(set(labels))
    codes = np.array([names.index(x) for x in labels])[rows]
    place = np.empty(len(codes), dtype=np.int64)
    for code in range(len(names)):
        place[codes == code] = np.arange((codes == code).sum())
    chosen = np.argsort(place, kind="stable")[:n_landmarks]  # the languages take turns
    landmarks = found[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (found @ landmarks.T) @ root
    share = np.bincount(codes, minlength=len(names))
    weight = (1.0 / share)[codes] * len(codes) / len(names)  # every language counts alike
    target = np.where(codes[:, None] == np.arange(len(names)), 1.0, -1.0)
    gram = (features * weight[:, None]).T @ features + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, (features * weight[:, None]).T @ target)
    return LanguageModel(landmarks.astype(np.float32), (root @ solved).astype(np.float32), names, int(share.argmax()))


def training_sample(docs: DataFrame, per_language: int, piece: int = PIECE) -> list:
    """Up to ``per_language`` pieces of text for each label, at most one per document.

    Labels are counted first, so that of a frequent one only the rows with small
    keys, about four times the sample, are ranked together."""
    order = Window.partitionBy("lang").orderBy("key", "doc_id")
    labelled = docs.where(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().where(F.col("count") > 4 * per_language).collect()
    share = {r["lang"]: 4 * per_language / r["count"] for r in counts}
    limits = [F.lit(x) for lang, part in share.items() for x in (lang, int((part - 0.5) * 2**64))]
    small = F.coalesce(F.col("key") < F.try_element_at(F.create_map(*limits), "lang"), F.lit(True)) if limits else F.lit(True)
    chosen = (
        labelled.where(F.col("text").isNotNull())
        .select("doc_id", "lang", F.xxhash64(F.lit(5), "doc_id").alias("key"), F.col("text"))
        .where(small)
        .withColumn("room", F.greatest(F.length("text") - piece, F.lit(0)) + 1)
        .withColumn("text", F.substring("text", (F.pmod("key", "room") + 1).cast("int"), F.lit(piece)))
        .where(F.col("text").rlike(r"\p{L}"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language)
    )
    return chosen.select("lang", "text").orderBy("lang", "n").collect()


def _score(model: LanguageModel | None, unknown: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            best = np.zeros(len(column))
            label = np.full(len(column), -1)
            for first, end, data, offsets in slices(column) if model else ():
                total = np.zeros((end - first, len(model.labels)))
                for rows, found in presence(data, offsets):
                    kernel = _scaled(found) @ model.landmarks.T
                    np.add.at(total, rows, (kernel @ model.weights) * found.sum(axis=1, keepdims=True))
                ascii_letter = (_FOLD[data] != 0x20) & (data < 0x80)
                letters = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[offsets])
                known = letters > 0
                for row in np.flatnonzero(~known):
                    known[row] = any(map(str.isalpha, column[int(first + row)].as_py() or ""))
                strange = known & ~total.any(axis=1)  # no landmark holds any n-gram of the text
                total[strange, model.usual] = 1e-6
                label[first:end] = np.where(known, total.argmax(axis=1), -1)
                # Share of the winner after moving all scores above zero.
                moved = total - total.min(axis=1, keepdims=True)
                best[first:end] = np.where(known, moved.max(axis=1) / np.maximum(moved.sum(axis=1), 1e-9), 0.0)
                best[first:end][strange] = 1 / len(model.labels)
                if len(model.labels) == 1:
                    best[first:end] = np.where(known, 1.0, 0.0)
            names = np.array([*(model.labels if model else []), unknown], dtype=object)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch({**columns, "lang_pred": pa.array(names[label], pa.string()), "score": pa.array(best)})

    return run


def identify_languages(
    docs: DataFrame, learn: Column, per_language: int = 500, unknown: str = "und"
) -> DataFrame:
    """Predict the language of every text.

    Learns from a sample of the rows where ``learn`` holds and lang is not
    null: at most ``per_language`` pieces of PIECE characters per label. Whole
    texts are scored, piece by piece, from their text alone. Returns doc_id,
    lang_pred (one of the learned labels) and score (0 to 1, the winner's
    share). Texts unlike all training texts get the label with the most training
    pieces. Null texts and texts without a letter get ``unknown`` and 0, as do
    all texts if no labelled row exists. Repeated rows are scored each; an
    empty table gives an empty result; other columns are ignored.
    """
    sample = training_sample(docs.where(learn).select("doc_id", "lang", "text"), per_language)
    model = fit([r["text"] for r in sample], [r["lang"] for r in sample])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(model, unknown), "doc_id long, lang_pred string, score double"
    )
