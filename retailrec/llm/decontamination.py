"""Find benchmark passages in documents by winnowing.

Texts become sequences of words. Of all word 4-grams inside each window only
the one with the smallest hash is kept, on both sides alike, so two texts that
share a whole window always share a kept 4-gram. Documents and benchmark items
meet in a join on these few fingerprints; each hit is then extended to the
windows around it, which are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 4


def benchmark_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _paired(df: DataFrame, col: str, distance: int, combine) -> DataFrame:
    """Replace array ``col`` by combine(element, element ``distance`` further on)."""
    n = F.greatest(F.size(col) - distance, F.lit(0))
    return df.withColumn(
        col, F.zip_with(F.slice(col, F.lit(1), n), F.slice(col, F.lit(distance + 1), n), combine)
    )


def _spread(df: DataFrame, col: str, length: int, combine) -> DataFrame:
    """Combine every ``length`` neighbours of array ``col`` by doubling."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        df = _paired(df, col, step, combine)
        reach += step
    return df


def grams(df: DataFrame, window: int, gram: int = GRAM) -> DataFrame:
    """Add ``grams``: the hashes of all word n-grams, n = min(gram, window)."""
    df = df.withColumn("grams", F.transform("words", lambda w: F.xxhash64(w)))
    return _spread(df, "grams", min(gram, window), lambda a, b: F.xxhash64(a, b))


def fingerprints(df: DataFrame, window: int, gram: int = GRAM) -> DataFrame:
    """Turn ``grams`` into the distinct smallest hashes of all windows of ``window`` words."""
    df = _spread(df, "grams", window - min(gram, window) + 1, lambda a, b: F.least(a, b))
    return df.withColumn("grams", F.array_distinct("grams"))


# The arrays are exploded with explode_outer and filtered afterwards: for a plain
# explode the optimizer adds a test for empty arrays below all the steps that
# build them, which computes every array many times over.


def _positions(first: Column, last: Column) -> Column:
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _window_texts(starts: Column, length: int) -> Column:
    """(start, window) for each start: ``length`` words joined by blanks.

    Picking single words keeps the cost per window independent of the text's length.
    """

    def window(start: Column) -> Column:
        picked = [F.get("words", start + i - 1) for i in range(length)]
        return F.struct(start.alias("start"), F.concat_ws(" ", *picked).alias("window"))

    return F.transform(starts, window)


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window text: length, window, item_ids (sorted strings)."""
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.size("words")
    last = size - window + 1
    pieces = F.when(last < 1, F.array(F.struct(F.lit(1).alias("start"), F.array_join("words", " ").alias("window"))))
    pieces = pieces.otherwise(_window_texts(_positions(F.lit(1), last), window))
    return (
        items.select("item_id", F.least(size, F.lit(window)).alias("length"), F.explode_outer(pieces).alias("piece"))
        .select("item_id", "length", F.col("piece.window").alias("window"))
        .groupBy("length", "window")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie inside a window of a benchmark item.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Returns doc_id, n_words, n_hit, n_items, item_ids and
    contaminated, one row per row of ``docs``. Null and empty texts have no
    words, on either side. Rows with equal id and text get equal results; rows
    with equal id and different texts are judged apart. Items without an id
    can contaminate but are not listed. An empty benchmark contaminates
    nothing. Other columns are ignored.
    """
    windows = stored(item_windows(benchmark, window))
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most ``window`` rows
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    worded = texts.withColumn("words", benchmark_words(F.col("text"))).drop("text")

    found = None
    for length in sorted(lengths):
        same = windows.where(F.col("length") == length)
        wanted = stored(
            fingerprints(grams(same.select(F.split("window", " ").alias("words")), length), length)
            .select(F.explode_outer("grams").alias("gram"))
            .where("gram is not null")
            .distinct()
        )
        # Fingerprints that occur on both sides, as one short array per document.
        hits = stored(
            fingerprints(grams(worded, length), length)
            .select("doc_id", "text_key", F.explode_outer("grams").alias("gram"))
            .join(wanted, "gram")
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set("gram").alias("hits"))
        ).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "hits")
        near = grams(_with(worded, hits), length)
        reach = length - min(GRAM, length)
        at = F.filter(
            F.transform("grams", lambda g, i: F.when(F.array_contains("hits", g), i + 1)), lambda p: p.isNotNull()
        )
        near = near.withColumn("at", at).withColumn(
            "starts",
            F.array_distinct(
                F.flatten(F.transform("at", lambda p: F.sequence(F.greatest(p - reach, F.lit(1)), p)))
            ),
        )
        matched = (
            near.select(
                "doc_id", "text_key", F.size("words").alias("size"),
                F.explode_outer(_window_texts(F.col("starts"), length)).alias("piece"),
            )
            .where(F.col("piece.start") + length - 1 <= F.col("size"))
            .select("doc_id", "text_key", F.lit(length).alias("length"), "piece.start", "piece.window")
            .join(same.drop("length"), "window")
            .drop("window")
        )
        found = matched if found is None else found.unionByName(matched)

    sized = texts.select("doc_id", "text_key", F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
    if found is None:
        none = F.array().cast("array<string>")
        return sized.select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
            none.alias("item_ids"), F.lit(False).alias("contaminated"),
        )
    covered = F.array_distinct(
        F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    )
    results = stored(
        found.groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
        .select(
            F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
            F.size(covered).cast("long").alias("n_hit"), "item_ids",
        )
    )
    return _with(sized, results, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def _with(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return texts.join(found, same, how).drop("hit_id", "hit_key")
