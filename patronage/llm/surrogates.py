"""Replacing personal data by consistent made-up values."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import discard, store
from patronage.llm.entities import HINT, find_entities, surrogate, written_like
from patronage.sources.storage import ship_package


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every distinct (``kind``, ``value``) a ``surrogate`` that nothing else has.

    A surrogate is refused if another entity of its kind got it or if it is
    itself an entity of the corpus.  Of several that want it the smallest
    value wins; the others draw again until all are served.
    """
    ship_package(entities.sparkSession)
    secret = key.encode()
    entities = store(entities.distinct())
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    waiting, served, attempt = entities, None, 0
    while True:

        def draw(batches: Iterator[pd.DataFrame], attempt: int = attempt) -> Iterator[pd.DataFrame]:
            for batch in batches:
                drawn = [surrogate(secret, k, v, attempt) for k, v in zip(batch["kind"], batch["value"])]
                yield batch.assign(surrogate=drawn)

        drawn = store(waiting.mapInPandas(draw, "kind string, value string, surrogate string"))
        winners = store(
            drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
            .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate")
        )
        served = winners if served is None else served.unionByName(winners)
        waiting = store(drawn.join(winners, ["kind", "value"], "left_anti").select("kind", "value"))
        discard(drawn)
        if waiting.isEmpty():
            return served
        taken, attempt = taken.unionByName(winners.select("kind", "surrogate")), attempt + 1


def slot(kind: str) -> str:
    """What a stand-in belongs to: all roles that a name has are one."""
    part, *more = kind.split(" ")
    return f"name {more[0]}" if part in ("given", "surname") else kind


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Put a made-up value in place of each piece of personal data in ``text``.

    Found are e-mail and IPv4 addresses, card and phone numbers, and names
    after a title.  The same entity gets the same stand-in in all texts,
    different ones get different stand-ins, of the same type, gender, script
    and way of writing.  A name keeps its stand-in under any title, with and
    without a given name; if it is a given name anywhere, it gets one.  Who has
    the key can repeat the mapping.

    All rows and columns stay, with ``n_replaced`` (long) added; an input
    column of that name is replaced.  Null texts stay null.  Texts without
    anything that looks like an entity are never moved.  Long texts are searched
    whole; repeated rows are replaced alike; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_replaced")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))

    def mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(k, slot(e.kind), e.kind, e.value) for k, t in zip(batch["_key"], batch["text"]) for e in find_entities(t)}
            yield pd.DataFrame(sorted(rows), columns=["_key", "slot", "kind", "value"])

    found = store(
        keyed.where(hinted).select("_key", "text")
        .mapInPandas(mentions, "_key long, slot string, kind string, value string").distinct()
    )
    # Given names come before surnames in the alphabet.
    entities = store(found.groupBy("slot", "value").agg(F.min("kind").alias("kind")))
    stand_ins = store(entities.join(assign_surrogates(entities.select("kind", "value"), key), ["kind", "value"]))
    by_text = store(
        found.select("_key", "slot", "value").distinct().join(stand_ins, ["slot", "value"]).groupBy("_key")
        .agg(F.collect_list(F.struct("slot", "value", "surrogate")).alias("_new"))
    )
    discard(found)

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = [], []
            for text, new in zip(batch["text"], batch["_new"]):
                parts, at, n = [], 0, 0
                if new is not None:
                    known = {(e["slot"], e["value"]): e["surrogate"] for e in new}
                    for e in find_entities(text):
                        stand_in = written_like(text[e.start : e.end], known[slot(e.kind), e.value], e.kind)
                        parts += [text[at : e.start], stand_in]
                        at, n = e.end, n + 1
                texts.append("".join(parts) + text[at:])
                counts.append(n)
            yield batch.drop(columns="_new").assign(text=texts, n_replaced=counts)

    changed = keyed.where(hinted).join(by_text, "_key", "left").drop("_key")
    schema = docs.schema.add("n_replaced", "long")
    return changed.mapInPandas(replace, schema).unionByName(
        docs.where(~hinted).withColumn("n_replaced", F.lit(0).cast("long"))
    )
