"""Mix sources to target weights: rake token totals to source, language and topic shares, then sample.

Documents fall into cells (source, language, topic).  Iterative proportional fitting scales the
cells' tokens until the totals of every source, language and topic meet their target shares.  The
sample keeps at least a set share of all tokens.  Cells too small for their part of it stay whole,
and the others are scaled to fill the gap; where no cell is too small, the expected token shares
of the sample are the targets.  Only DataFrame functions run on the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafactor.session import materialize, read_table

OTHER = "other"
LANGUAGE_SHARES = {"en": 0.58, "de": 0.15, "fr": 0.15, "es": 0.11, OTHER: 0.01}
TOPIC_SHARES = {"prose": 0.91, "legal": 0.04, "web": 0.02, OTHER: 0.03}
KEPT_TOKENS = 0.5
_FACTOR_LIMIT = 1e60  # keeps the factors of targets that contradict each other finite


def _has_any(text: Column, parts: str) -> Column:
    return reduce(Column.__or__, (F.contains(text, F.lit(part)) for part in parts.split()))


def surface_topic(text: Column) -> Column:
    """A coarse topic from wording: legal notices, web page matter, tables and code, or prose.

    Plain substrings, without first letters that may be capital, scan texts faster than patterns.
    """
    return (
        F.when(_has_any(text, "opyright icense icence arranty"), "legal")
        .when(_has_any(text, "http:// https:// www. ookies ubscribe"), "web")
        .when(_has_any(text, "| { <"), OTHER)
        .otherwise("prose")
    )


def _words(text: Column) -> Column:
    """Spaces and line breaks plus one: close to the number of words, without pattern matching."""
    joined = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.when(text == "", 0).otherwise(F.octet_length(text) - F.octet_length(joined) + 1).cast("long")


def _listed(column: Column, shares: Mapping[str, float]) -> Column:
    return F.when(column.isin([k for k in shares if k != OTHER]), column).otherwise(OTHER)


def _lookup(column: Column, values: Mapping[str, float]) -> Column:
    if not values:
        return F.lit(0.0)
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.coalesce(F.create_map(*pairs)[column], F.lit(0.0))


def _shares_present(shares: Mapping[str, float], present: set[str]) -> dict[str, float]:
    total = sum(v for k, v in shares.items() if k in present)
    return {k: v / total if total else 1 / len(present) for k, v in shares.items() if k in present}


def _targets(shares: Mapping[str, float], present: Mapping[str, float], kept: float) -> dict[str, float]:
    """Tokens in proportion to ``shares`` that sum to ``kept``, but nowhere more than are ``present``."""
    whole: set[str] = set()
    while True:
        rest = sum(v for k, v in shares.items() if k not in whole)
        scale = (kept - sum(present[k] for k in whole)) / rest if rest else 0.0
        more = {k for k, v in shares.items() if k not in whole and v * scale >= present[k]}
        if not more:
            return {k: present[k] if k in whole else v * scale for k, v in shares.items()}
        whole |= more


def _source_targets(by_source: DataFrame, kept: float) -> Column:
    """The same for sources, by their columns ``share`` and ``present``: Spark sums, however many there are."""
    scale, whole = 0.0, -1
    while True:
        is_whole = F.col("share") * F.lit(scale) >= F.col("present")
        count, tokens, rest = by_source.agg(
            F.count_if(is_whole), F.sum(F.when(is_whole, F.col("present"))), F.sum(F.when(~is_whole, F.col("share")))
        ).first()
        if count == whole or not rest:
            return F.least(F.col("share") * F.lit(scale), "present") if rest else F.col("present")
        scale, whole = (kept - (tokens or 0.0)) / rest, count


def _fit(cells: DataFrame, languages: Mapping[str, float], topics: Mapping[str, float], tolerance: float, sweeps: int):
    """``cells`` with the ``factor`` of their source, and the factors of languages and topics as a column.

    A cell keeps the product of its three factors, at most all of its tokens.  ``languages``,
    ``topics`` and the column ``target`` of sources are in tokens.  Spark sums over all cells in
    each sweep.  The driver sees two totals for each listed language and topic, however many
    sources there are.
    """
    language_factor, topic_factor = dict.fromkeys(languages, 1.0), dict.fromkeys(topics, 1.0)
    kept = sum(languages.values())

    def shared_factor() -> Column:
        return _lookup(F.col("language"), language_factor) * _lookup(F.col("topic"), topic_factor)

    def with_factor() -> DataFrame:
        shared = shared_factor()
        falling = Window.partitionBy("source").orderBy(shared.desc())
        # if the cells before this one stay whole, the others need this factor; the largest one is right
        before = F.coalesce(F.sum("tokens").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum(F.col("tokens") * shared).over(falling.rowsBetween(0, Window.unboundedFollowing))
        needed = F.when(rest > 0, (F.col("target") - before) / rest)
        return cells.select("*", needed.alias("needed")).withColumn(
            "factor", F.coalesce(F.max("needed").over(Window.partitionBy("source")), F.lit(0.0))
        )

    for _ in range(sweeps):
        part = F.col("factor") * shared_factor()
        sums = {
            (r["language"], r["topic"]): [r["whole"], r["part"]]
            for r in with_factor()
            .groupBy("language", "topic")
            .agg(
                F.sum(F.when(part >= 1, F.col("tokens")).otherwise(0)).alias("whole"),
                F.sum(F.when(part < 1, F.col("tokens") * part).otherwise(0.0)).alias("part"),
            )
            .collect()
        }
        miss = 0.0
        for place, own, targets in ((0, language_factor, languages), (1, topic_factor, topics)):
            for key, target in targets.items():
                cells_of = [v for k, v in sums.items() if k[place] == key]
                whole, part_kept = (sum(v[i] for v in cells_of) for i in (0, 1))
                miss = max(miss, abs(whole + part_kept - target))
                if part_kept <= 0 and whole <= target:
                    continue
                ratio = (target - whole) / part_kept if target > whole and part_kept > 0 else target / (whole + part_kept)
                own[key] = min(max(own[key] * ratio, 1 / _FACTOR_LIMIT), _FACTOR_LIMIT)
                for v in cells_of:
                    v[1] *= ratio
        if miss <= tolerance * kept:
            break
    return with_factor(), shared_factor()


def mix_to_targets(
    docs: DataFrame,
    languages: Mapping[str, float] = LANGUAGE_SHARES,
    topics: Mapping[str, float] = TOPIC_SHARES,
    source_power: float = 0.85,
    topic: Column | None = None,
    seed: int = 7,
    keep: float = KEPT_TOKENS,
    tolerance: float = 1e-6,
    sweeps: int = 50,
) -> DataFrame:
    """Rake the token weights of ``docs`` to target shares and decide which documents stay.

    ``languages`` and ``topics`` give target shares of tokens; values they don't list count as
    "other", and the shares of those that do not occur go to the rest in proportion.  A source's
    target is its tokens to the power ``source_power``, which lowers the weight of large sources.
    Tokens are words, counted by the spaces and line breaks between them.  ``topic`` is a column over ``docs``, by default
    :func:`surface_topic`.  Targets that contradict each other (a source with one language only,
    say) end as close as ``sweeps`` rounds bring them.

    The sample is expected to hold the share ``keep`` of all tokens, or more where the targets can
    be met with more.  A source, language or topic with fewer tokens than its target stays whole
    and the rest is shared out among the others; :func:`expected_shares` reports by how much each
    target is missed.

    Returns one row per input row: ``document`` (the row as it was, so its names cannot clash),
    ``source``, ``language``, ``topic``, ``tokens``, ``probability`` and ``sampled``.  Null
    sources form one source of their own.  The draw is a hash of seed, doc_id and text, so
    repeated rows share it and a repeated run makes the same choice.  Empty texts carry no
    weight, and stay with the probability of their cell.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce("source", F.lit("")).alias("source"),
        _listed(F.col("lang"), languages).alias("language"),
        _listed(topic if topic is not None else surface_topic(text), topics).alias("topic"),
        _words(text).alias("tokens"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)).alias("draw"),
    )
    cells = materialize(
        rows.groupBy("source", "language", "topic").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells"
    )
    by_source = cells.groupBy("source").agg(
        F.sum("tokens").alias("present"), F.pow(F.sum("tokens"), F.lit(source_power)).alias("share")
    )
    present: dict[str, Counter] = {"language": Counter(), "topic": Counter()}
    for language, of_topic, tokens in cells.groupBy("language", "topic").agg(F.sum("tokens")).collect():
        present["language"][language] += tokens
        present["topic"][of_topic] += tokens
    kept = keep * present["language"].total()
    cells = materialize(cells.join(by_source.withColumn("target", _source_targets(by_source, kept)), "source"), "cells")
    factors, shared = _fit(
        cells,
        _targets(_shares_present(languages, set(present["language"])), present["language"], kept),
        _targets(_shares_present(topics, set(present["topic"])), present["topic"], kept),
        tolerance,
        sweeps,
    )
    part = F.least(F.coalesce(F.col("factor") * shared, F.lit(0.0)), F.lit(1.0))
    factors = materialize(factors, "factors")
    largest = factors.agg(F.max(part)).first()[0] or 1.0
    return (
        rows.join(factors.groupBy("source").agg(F.max("factor").alias("factor")), "source", "left")
        .withColumn("probability", part / F.lit(largest))
        .withColumn("sampled", F.col("draw") < F.col("probability"))
        .select("document", "source", "language", "topic", "tokens", "probability", "sampled")
    )


def expected_shares(
    mixed: DataFrame,
    languages: Mapping[str, float] = LANGUAGE_SHARES,
    topics: Mapping[str, float] = TOPIC_SHARES,
    source_power: float = 0.85,
) -> DataFrame:
    """How far the sample of :func:`mix_to_targets` is expected to miss its targets.

    One row per source, language and topic: ``kind``, ``value``, ``tokens``, ``kept_tokens``
    (expected), ``target`` and ``share`` of the sample, and ``shortfall``, negative where the
    share is above the target.
    """
    kept = F.col("tokens") * F.col("probability")
    cells = materialize(
        mixed.groupBy("source", "language", "topic").agg(F.sum("tokens").alias("tokens"), F.sum(kept).alias("kept_tokens")),
        "shares",
    )
    weights = {
        "source": F.pow("tokens", F.lit(source_power)),
        "language": _lookup(F.col("value"), languages),
        "topic": _lookup(F.col("value"), topics),
    }

    def of(kind: str) -> DataFrame:
        totals = (
            cells.groupBy(F.col(kind).alias("value"))
            .agg(F.sum("tokens").alias("tokens"), F.sum("kept_tokens").alias("kept_tokens"))
            .where("tokens > 0")
            .withColumn("weight", weights[kind])
        )
        weight, every = totals.agg(F.sum("weight"), F.sum("kept_tokens")).first()
        target, share = (F.try_divide(F.col(c), F.lit(n)) for c, n in (("weight", weight), ("kept_tokens", every)))
        return totals.select(
            F.lit(kind).alias("kind"), "value", "tokens", "kept_tokens",
            target.alias("target"), share.alias("share"), (target - share).alias("shortfall"),
        )

    return reduce(DataFrame.unionByName, map(of, weights))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and decision for every row of the ``documents`` table."""
    mixed = mix_to_targets(read_table(spark, folder, "documents"))
    return mixed.select("document.doc_id", "source", "language", "topic", "tokens", "probability", "sampled")
