"""Credentials in texts: candidate strings and a random forest that drops false ones."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import WHITE

# A run of 16 or more key characters that isn't a plain word.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
MIXED = r"[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]"
# Words that announce a credential, and words that announce another identifier.
CREDENTIAL = r"(?i)token|secret|passw|pwd|api_?key|access_?key|private_?key|credential|bearer|auth"
# A credential's name, and the name with a sign of assignment; the value follows at once or as the next word.
NAME = r"(?i)(?:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)[_-]?key|credentials?)[\"']?"
ASSIGNS = NAME + "(?:=>|:=|[=:])"
EDGES = r"^[\"'`(<\[{]+|[\"'`)>\]},;.]+$"
IDENTIFIER = r"(?i)commit|revision|sha-?[0-9]*\b|md5|hash|checksum|digest|uuid|guid|\bid\b|order|version|build"
PATH = r"(?i)[./\\][a-z]{2,4}\b|://|/[^/]+/"

FEATURES = ("length", "transitions", "digits", "letters", "coverage", "path", "credential", "identifier", "assigned", "announced", "capitals", "signs")


def _announced_value(i: Column) -> Column:
    """The value that word ``i`` gives to a credential's name, without quotes; null if it gives none."""
    word, last, last_but_one = (F.get("_words", i - k) for k in (0, 1, 2))
    apart = last.rlike(ASSIGNS + "$") | (last.rlike("^(?:=>|:=|[=:])$") & last_but_one.rlike(NAME + "$"))
    value = F.when(word.rlike(ASSIGNS + r"[\"']*[^\"']"), F.regexp_extract(word, ASSIGNS + "(.*)$", 1))
    value = value.when(apart & ~word.rlike("^(?:=>|:=|[=:])$"), word)
    return F.nullif(F.regexp_replace(value, EDGES, ""), F.lit(""))


def find_candidates(texts: DataFrame, *keep: str) -> DataFrame:
    """One row for each candidate: ``keep``, ``position`` (its word), ``candidate``, ``word``, ``before`` and ``announced``.

    Candidates are runs of 16 or more key characters with digits or mixed case,
    and values of any length and with any signs that are assigned to a
    credential's name (``announced``).  ``before`` holds the three words ahead.  A
    word with several runs gives its longest stretch first to last, each as a
    row.  Null texts have none.
    """
    words = F.split(F.ltrim(F.col("text")), WHITE)
    # A sign of assignment may stand apart from the name.
    spaced = ASSIGNS.replace("(?:=>", r"\s*(?:=>")
    places = F.filter(
        F.transform(
            "_words",
            lambda w, i: F.struct(
                i.alias("position"),
                F.when(F.col("_assigns"), _announced_value(i)).alias("value"),
                (w.rlike(RUN) & w.rlike(MIXED)).alias("run"),
            ),
        ),
        lambda p: p["run"] | p["value"].isNotNull(),
    )
    found = (
        # Most texts have neither and aren't split at all.
        texts.select(*keep, "text", F.col("text").rlike(spaced).alias("_assigns"))
        .where(F.col("_assigns") | F.col("text").rlike(RUN))
        .select(*keep, "_assigns", words.alias("_words"))
        .select(*keep, "_words", F.explode(places).alias("_p"))
        .select(
            *keep,
            F.col("_p.position").alias("position"),
            F.get("_words", F.col("_p.position")).alias("word"),
            F.concat_ws(" ", *[F.get("_words", F.col("_p.position") - k) for k in (3, 2, 1)]).alias("before"),
            F.col("_p.value").alias("_value"),
        )
    )
    runs = F.filter(F.regexp_extract_all("word", F.lit(f"({RUN})"), F.lit(1)), lambda r: r.rlike(MIXED))
    # A run that holds the value, or is part of it, is the same candidate.
    others = F.filter(runs, lambda r: F.col("_value").isNull() | ~(F.contains(r, F.col("_value")) | F.contains(F.col("_value"), r)))
    candidates = F.concat(
        F.transform(F.array_compact(F.array("_value")), lambda v: F.struct(v.alias("candidate"), F.lit(True).alias("announced"))),
        F.transform(others, lambda r: F.struct(r.alias("candidate"), F.lit(False).alias("announced"))),
    )
    return found.select(*keep, "position", "word", "before", F.inline(candidates))


def _triples(word: Column) -> Column:
    """All runs of three characters; a shorter word is one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.substr(word, i, F.lit(3)))


def common_trigrams(texts: DataFrame, most: int = 1500) -> list[str]:
    """The triples of letters a to z that occur in most lines of all texts."""
    lines = texts.select(F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    # A look-ahead takes up no characters, so triples overlap.
    triples = F.array_distinct(F.regexp_extract_all("line", F.lit("(?=([a-z]{3}))"), F.lit(1)))
    counted = lines.select(F.explode(triples).alias("g")).groupBy("g").count()
    return [row["g"] for row in counted.orderBy(F.desc("count"), "g").limit(most).collect()]


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def with_features(candidates: DataFrame, trigrams: list[str]) -> DataFrame:
    """Add the forest's inputs, all doubles, as ``features``."""
    triples = _triples(F.lower("candidate"))
    known = F.split(F.lit(" ".join(trigrams)), " ")
    values = {
        "length": F.length("candidate"),
        "transitions": _share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "digits": _share("[0-9]"),
        "letters": F.size(F.array_distinct(F.split(F.lower("candidate"), ""))) / F.length("candidate"),
        "coverage": F.size(F.array_intersect(triples, known)) / F.greatest(F.length("candidate") - 2, F.lit(1)),
        "path": F.col("word").rlike(PATH),
        "credential": F.concat_ws(" ", "before", "word").rlike(CREDENTIAL),
        "identifier": F.concat_ws(" ", "before", "word").rlike(IDENTIFIER),
        "assigned": F.concat_ws(" ", "before", "word").rlike("[=:]\\s*[\"']?" + RUN),
        "announced": F.col("announced"),
        "capitals": _share("[A-Z]"),
        "signs": _share("[^A-Za-z0-9]"),
    }
    numbers = candidates.withColumns({f"_{name}": value.cast("double") for name, value in values.items()})
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features")
    return assembler.transform(numbers).drop(*[f"_{name}" for name in FEATURES])


def train_secret_model(
    findings: DataFrame, trigrams: list[str], trees: int = 30, depth: int = 6, seed: int = 5
) -> RandomForestClassificationModel:
    """Fit a forest to labelled findings: ``text`` and ``secret`` (whether its candidates are credentials)."""
    labelled = with_features(find_candidates(findings, "secret"), trigrams).withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7, minInstancesPerNode=3)
    table = labelled.select("features", "label").cache()
    try:
        return forest.fit(table)
    finally:
        table.unpersist()


def scan_secrets(docs: DataFrame, findings: DataFrame, accept: float = 0.5) -> DataFrame:
    """Find credentials in every ``text``.

    Candidates are runs of 16 or more key characters with digits or mixed
    case, and whatever is assigned to a credential's name.  A random forest
    judges their length, changes between kinds of characters, cover by common
    letter triples, paths and the words ahead.  It learns from ``findings``; the
    triples are counted over all of ``docs``.

    Returns ``doc_id``, ``position`` (the word's place in the text, from 0),
    ``candidate``, ``probability`` and ``is_secret``, one row for each candidate, so
    that what was dropped can be looked into.  Null and empty texts have no
    candidates; repeated rows repeat theirs.
    """
    trigrams = common_trigrams(docs)
    model = train_secret_model(findings, trigrams)
    judged = model.transform(with_features(find_candidates(docs, "doc_id"), trigrams))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(
        "doc_id", "position", "candidate", probability.alias("probability"), (probability >= accept).alias("is_secret")
    )
