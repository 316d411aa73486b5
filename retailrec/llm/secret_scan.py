"""Find credentials in texts and drop the false alarms with a random forest.

Every long run of key-like characters is a candidate, and so is every value,
however short, that is assigned to the name of a credential. The forest judges it by
its length, its changes between kinds of characters, how much of it consists of
dictionary words, whether it is part of a path, and by the words before it. It learns
from findings that people have judged; how much each neighbouring word speaks for a
credential comes from them too. The dictionary holds the frequent words of the corpus.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored

MIN_LENGTH = 16
VALUE = rf"[A-Za-z0-9+/_\-]{{{MIN_LENGTH},}}={{0,2}}"
# Names that credentials are assigned to.
SECRET_NAMES = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i))|bearer|credential"
# Such a name up to the sign that assigns a value, and the value: in quotes, or up to the word's closing marks.
NAME = rf"(?:{SECRET_NAMES})[\w.\-]*[\"'`\]]*"
QUOTED = rf"{NAME}\s?[:=]+>?\s?([\"'`])(\S+?)\1"
PLAIN = rf"{NAME}\s?[:=]+>?\s?([^\s\"'`:=>]\S*?)[\"'`,;.)\]}}]*$"
NEAR = 6  # words before a value that are weighed
FREQUENT_WORDS = 500  # words of the corpus that count as frequent
TELLING_WORDS = 256  # neighbouring words that have a weight
# Words of identifiers, paths and placeholders, which are rare in running text.
IDENTIFIER_WORDS = (
    "about", "account", "admin", "and", "build", "change", "class", "client", "config", "content", "create", "data",
    "default", "demo", "example", "file", "filter", "for", "from", "group", "handler", "home", "image", "index",
    "international", "key", "license", "list", "local", "manager", "message", "model", "name", "node", "number",
    "object", "other", "page", "placeholder", "process", "public", "query", "request", "response", "result", "sample",
    "server", "service", "session", "source", "static", "string", "system", "table", "test", "that", "the", "this",
    "tion", "type", "update", "user", "value", "version", "with", "your",
)
FEATURES = (
    "length", "changes", "digits", "capitals", "variety", "dictionary", "slashes", "in_path", "named", "assigned", "quoted", "neighbours",
)


def _named(before: Column, word: Column) -> Column:
    """``word`` with the credential name that the words before it end in, if any."""
    return F.concat_ws(" ", F.regexp_extract(before, rf"{NAME}\s?[:=]*>?$", 0), word)


def candidates(docs: DataFrame) -> DataFrame:
    """All candidates: doc_id, place (word number from 0), value, word (the
    whole word around the value), before (the two words before it) and near (the
    NEAR words before it)."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id", F.split(text, r"[\x20\x09-\x0D]+").alias("words"), text.rlike(SECRET_NAMES).alias("names")
    )

    def before(i: Column, n: int = 2) -> Column:
        return F.concat_ws(" ", *[F.get("words", i - back) for back in range(n, 0, -1)])

    def is_assigned(word: Column, i: Column) -> Column:
        near = word.rlike("[:=]") | F.get("words", i - 1).rlike("[:=]>?$")
        return F.col("names") & near & (_named(before(i), word).rlike(QUOTED) | _named(before(i), word).rlike(PLAIN))

    long_words = F.filter(
        F.transform(
            "words", lambda w, i: F.when(((F.length(w) >= MIN_LENGTH) & w.rlike(VALUE)) | is_assigned(w, i), i)
        ),
        lambda i: i.isNotNull(),
    )
    found = words.withColumn("places", long_words).select(
        "doc_id",
        F.explode_outer(
            F.transform(
                "places",
                lambda i: F.struct(
                    i.alias("place"),
                    F.get("words", i).alias("word"),
                    before(i).alias("before"),
                    before(i, NEAR).alias("near"),
                ),
            )
        ).alias("found"),
    )
    named = _named(F.col("found.before"), F.col("found.word"))
    values = F.array_union(
        F.regexp_extract_all("found.word", F.lit(VALUE), F.lit(0)),
        F.array_union(
            F.regexp_extract_all(named, F.lit(QUOTED), F.lit(2)), F.regexp_extract_all(named, F.lit(PLAIN), F.lit(1))
        ),
    )
    values = found.where("found is not null").select("doc_id", "found.*", F.explode(values).alias("value"))
    return values.select("doc_id", "place", "value", "word", "before", "near")


def located(findings: DataFrame) -> DataFrame:
    """``findings`` (text, finding) with the columns of a candidate: value, word,
    before and near, taken from the first place where the finding stands. Rows
    without a finding, or whose text doesn't hold it, are left out."""
    lead = F.substring("text", F.lit(1), F.expr("instr(text, finding)") - 1)
    tail = F.expr("substring(text, instr(text, finding) + length(finding))")
    words = F.split("lead", r"[\x20\x09-\x0D]+")
    held = findings.where("length(finding) > 0 and instr(text, finding) > 0").withColumns({"lead": lead, "tail": tail})
    cut = held.withColumn("words", words).withColumn("n", F.size("words"))

    def last(n: int) -> Column:
        return F.concat_ws(" ", *[F.get("words", F.col("n") - 1 - back) for back in range(n, 0, -1)])

    word = F.concat(F.get("words", F.col("n") - 1), "finding", F.regexp_extract("tail", r"^[^\x20\x09-\x0D]*", 0))
    added = {"value": F.col("finding"), "word": word, "before": last(2), "near": last(NEAR)}
    return cut.withColumns(added).drop("lead", "tail", "words", "n")


def frequent_words(docs: DataFrame, size: int = FREQUENT_WORDS) -> list[str]:
    """The ``size`` words of up to twelve letters a-z that most texts hold
    between blanks. A word counts if three texts or more hold it; several, not copies of one."""
    words = F.array_distinct(F.split(F.lower("text"), " "))
    held = docs.where("text is not null").select(F.xxhash64("text").alias("key"), F.explode(words).alias("word"))
    plain = F.length("word").between(1, 12) & (F.translate("word", "abcdefghijklmnopqrstuvwxyz", "") == "")
    counted = held.where(plain).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    top = counted.where("n >= 3 and low != high").orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def _dictionary(frequent: list[str]) -> list[str]:
    """IDENTIFIER_WORDS and the frequent words of at least four letters, long ones first."""
    return sorted({*IDENTIFIER_WORDS, *(w for w in frequent if len(w) > 3)}, key=lambda w: (-len(w), w))


def _neighbours() -> Column:
    """The different words near a value, among them the name it is assigned to."""
    lead = F.concat_ws(" ", "near", F.split_part("word", F.col("value"), F.lit(1)))
    return F.array_distinct(F.regexp_extract_all(F.lower(lead), F.lit(r"[\p{L}_]+"), F.lit(0)))


def neighbour_weights(labelled: DataFrame, size: int = TELLING_WORDS) -> dict[str, float]:
    """How much a word near a value speaks for a credential: the logarithm of its
    share among credentials over that among false alarms. Keeps the ``size`` words
    that tell most; words near fewer than five findings have no weight."""
    near = labelled.select("label", F.explode(F.array_append(_neighbours(), F.lit(""))).alias("near_word"))
    counts = near.groupBy("near_word").agg(
        F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no")
    )
    total = counts.where("near_word = ''").first()  # every finding has the empty word once
    if total is None:
        return {}
    weight = F.log((F.col("yes") + 1) / (total["yes"] + 2)) - F.log((F.col("no") + 1) / (total["no"] + 2))
    telling = counts.where("near_word != '' and yes + no >= 5").withColumn("weight", weight)
    strength = F.abs("weight") * F.sqrt(F.col("yes") + F.col("no"))
    return {r["near_word"]: r["weight"] for r in telling.orderBy(strength.desc(), "near_word").limit(size).collect()}


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def with_features(found: DataFrame, dictionary: list[str], weights: dict[str, float]) -> DataFrame:
    """``found`` with a column for each of FEATURES."""
    value, word, before = F.col("value"), F.col("word"), F.col("before")
    left = F.length(F.regexp_replace(F.lower(value), "|".join(dictionary), ""))
    lead = F.concat_ws(" ", before, F.split_part(word, value, F.lit(1)))
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    said = F.lit(0.0) if known is None else F.aggregate(
        _neighbours(), F.lit(0.0), lambda total, w: total + F.coalesce(F.try_element_at(known, w), F.lit(0.0))
    )
    features = {
        "length": F.length(value),
        "changes": _share(value, "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
        "dictionary": 1 - left / F.length(value),
        "slashes": _share(value, "/"),
        "in_path": word.rlike(r"://|^\.{0,2}/|[a-z]/[a-z]|\.[a-z]{2,4}$"),
        "named": lead.rlike(SECRET_NAMES),
        "assigned": lead.rlike(r"[=:]\W*$"),
        "quoted": lead.rlike(r"[\"'`]$"),
        "neighbours": said,
    }
    return found.withColumns({name: column.cast("double") for name, column in features.items()})


def label_by_assignment(found: DataFrame) -> DataFrame:
    """Labelled findings for a corpus that has none: a value assigned to the
    name of a credential is one, unless dictionary words fill half of it. Other
    than long keys, a password may hold such words if it has more than letters,
    but code and variables in its place are none.

    For every second long key the neighbouring words are hidden, so that the
    forest also learns what keys look like on their own. Passwords are known by
    those words only.
    """
    value, key = F.col("value"), F.col("value").rlike(f"^{VALUE}$")
    mixed = value.rlike("[A-Za-z]") & value.rlike("[^A-Za-z]")
    password = ~key & (mixed | (F.col("quoted") == 1)) & ~value.rlike(r"^[$%<{(\[]|^\*+$|\w\(")
    unlike_words = F.col("dictionary") < 0.5
    secret = (F.col("named") == 1) & (F.col("assigned") == 1) & ((key & unlike_words) | (password & (mixed | unlike_words)))
    hidden = key & (F.pmod(F.xxhash64("value", "doc_id"), F.lit(2)) == 0)
    labelled = found.withColumn("label", secret.cast("double"))
    return labelled.withColumns(
        {name: F.when(hidden, 0.0).otherwise(F.col(name)) for name in ("named", "assigned", "quoted")}
    )


def _sample(labelled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of each label, chosen by a hash of their content."""
    order = [F.xxhash64("value", "near"), *FEATURES]
    parts = [labelled.where(F.col("label") == x).select("label", *FEATURES).orderBy(*order).limit(rows) for x in (0.0, 1.0)]
    return parts[0].unionByName(parts[1])


def _fit(sample: DataFrame, trees: int) -> PipelineModel | float:
    """The forest, or the only label there is (0 without any)."""
    sample = stored(sample)
    labels = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return labels[0] if labels else 0.0
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5)
    return PipelineModel([assemble, forest.fit(assemble.transform(sample))])


def _judged(found: DataFrame, forest: PipelineModel | float) -> DataFrame:
    if isinstance(forest, float):
        scored = found.withColumn("score", F.lit(forest))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability").getItem(1))
    return scored.withColumn("secret", F.col("score") >= 0.5)


def _labelled(findings: DataFrame) -> DataFrame:
    return located(findings.where("is_credential is not null")).withColumn("label", F.col("is_credential").cast("double"))


def judge_findings(findings: DataFrame, labelled: DataFrame, sample_rows: int = 10_000, trees: int = 40) -> DataFrame:
    """Findings of another scanner with ``score`` (0 to 1) and ``secret`` (score of
    at least 0.5), to remove its false alarms.

    Both tables have text and finding, ``labelled`` also is_credential; rows
    where that is null teach nothing. At most ``sample_rows`` findings of each
    label are used. Findings that are null, empty or not in their text are left
    out; repeated rows are judged each. Other columns of ``findings`` stay, unless
    they have the name of a feature or of a column made here.
    """
    known = stored(_labelled(labelled).select("label", "value", "word", "before", "near"))
    dictionary, weights = _dictionary(frequent_words(labelled)), neighbour_weights(known)
    forest = _fit(_sample(with_features(known, dictionary, weights), sample_rows), trees)
    found = with_features(located(findings), dictionary, weights)
    return _judged(found, forest).select(*findings.columns, "score", "secret")


def scan_secrets(
    docs: DataFrame, findings: DataFrame | None = None, sample_rows: int = 10_000, trees: int = 40
) -> DataFrame:
    """All candidates with the forest's opinion: doc_id, place, value, score
    (0 to 1) and secret (score of at least 0.5).

    ``findings`` are labelled findings: text, finding and is_credential. They teach
    the forest what the words near a value say. Where those words are unknown, it
    goes by the candidates of ``docs``, labelled by ``label_by_assignment``; without
    findings it learns from these alone. Of each kind at most ``sample_rows`` rows
    of each label are used; all texts are scanned whole. If only one label occurs,
    that is the answer for all; if there are none, nothing is a secret. Null and
    empty texts have no candidates; repeated rows are scanned each; an empty table
    gives an empty result; other columns are ignored.
    """
    known = None if findings is None else stored(_labelled(findings).select("label", "value", "word", "before", "near"))
    frequent = frequent_words(docs)
    dictionary, weights = _dictionary(frequent), {} if known is None else neighbour_weights(known)
    # Words that stand everywhere in these texts say nothing about the value behind them.
    weights = {word: weight for word, weight in weights.items() if word not in frequent}
    found = stored(with_features(candidates(docs), dictionary, weights))
    sample = _sample(label_by_assignment(found), sample_rows)
    if known is not None:
        sample = sample.unionByName(_sample(with_features(known, dictionary, weights), sample_rows))
    return _judged(found, _fit(sample, trees)).select("doc_id", "place", "value", "score", "secret")


def redact(docs: DataFrame, found: DataFrame, key: Column | None = None, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret of ``found`` replaced by ``mark`` in the text
    of the document it was found in; values shorter than a key only where they
    are not part of a longer word. Columns and rows stay as they are.

    ``key`` tells which ``doc_id`` of ``found`` a document has; by default its own
    doc_id, where null matches null. Rows that share it are redacted alike. Null
    texts stay null, and other columns may have any name."""
    name = "_" * (1 + max(map(len, docs.columns)))
    value = F.struct(F.length("value").alias("n"), "value")
    secrets = stored(
        found.where("secret")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(value), asc=False).alias("values"))
        .select(F.struct("doc_id", "values").alias(name))
    )

    def without(text: Column, secret: Column) -> Column:
        literal = F.regexp_replace(secret["value"], r"(\p{Punct})", r"\\$1")
        alone = F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])"))
        return F.when(secret["n"] >= MIN_LENGTH, F.replace(text, secret["value"], F.lit(mark))).otherwise(
            F.regexp_replace(text, alone, F.lit(mark))
        )

    clean = F.aggregate(f"{name}.values", F.col("text"), without)
    here = (docs["doc_id"] if key is None else key).eqNullSafe(F.col(f"{name}.doc_id"))
    return docs.join(secrets, here, "left").select(
        *[F.when(F.col(name).isNull(), F.col("text")).otherwise(clean).alias("text") if c == "text" else docs[f"`{c}`"]
          for c in docs.columns]
    )
