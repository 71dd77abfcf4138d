"""Mixing documents to target weights of domains with soft membership.

A naive Bayes classifier, fitted on a table of labelled documents, gives every
document its posterior for each domain. Projected gradient least squares then
finds rates between 0 and a maximum, so that the expected tokens of each domain
match the targets, or keep to them where one domain is to be taken whole. Only DataFrame functions are used; the driver sees one number
per domain and step.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm.samples import bounded_sample
from manchete.session import cut_lineage

LABELLED_ROWS = 5_000
"""Labelled documents, picked by a hash of their key, on which the classifier is fitted."""

BUCKETS = 1 << 15
SMOOTHING = 20_000
"""Words of overall text that each domain's counts are blended with."""



@dataclass(frozen=True)
class Domains:
    """A fitted classifier: domain names, their log priors, and a weight per word bucket."""

    names: list[str]
    priors: list[float]
    weights: list[list[float]]


def _word_buckets(text: str) -> Column:
    """The hash bucket of every word of a text (null: none)."""
    words = F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\r\t", "   "), " ")
    return F.transform(F.array_remove(words, ""), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    domain: str = "domain",
    rows: int = LABELLED_ROWS,
) -> Domains:
    """Fit the classifier on at most ``rows`` documents that ``labels`` gives a domain."""
    picked = bounded_sample(labels.where(F.col(domain).isNotNull()).select(key, domain), key, rows)
    words = docs.select(key, text).join(F.broadcast(picked), key)
    counts: dict[str, dict[int, int]] = {}
    for row in (
        words.select(domain, F.explode(_word_buckets(text)).alias("bucket"))
        .groupBy(domain, "bucket").count().collect()
    ):
        counts.setdefault(str(row[0]), {})[row[1]] = row[2]
    texts = {str(row[0]): row[1] for row in words.groupBy(domain).count().collect()}
    names = sorted(counts)
    every = [1 + sum(counts[n].get(b, 0) for n in names) for b in range(BUCKETS)]
    overall = sum(every)
    weights = []
    for name in names:
        total = sum(counts[name].values())
        # Rare words lean on the overall frequency, so they speak for no domain.
        weights.append(
            [
                math.log((counts[name].get(b, 0) + SMOOTHING * every[b] / overall) / (total + SMOOTHING))
                - math.log(every[b] / overall)
                for b in range(BUCKETS)
            ]
        )
    return Domains(names, [math.log(texts[n] / sum(texts.values())) for n in names], weights)


def _evidence(buckets: str, weights: list[float]) -> Column:
    """Sum of the weights of a text's word buckets."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    return F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + table[bucket])


def domain_posteriors(
    docs: DataFrame, domains: Domains, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_tokens`` (words) and ``posterior``, the share of each domain in order.

    If no document had a label, there are no domains and posteriors are empty.
    """
    rows = docs.select(key, _word_buckets(text).alias("_words"))
    size = F.size("_words")
    if not domains.names:
        return rows.select(key, size.cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("posterior"))
    scores = [
        _evidence("_words", weights) + prior
        for weights, prior in zip(domains.weights, domains.priors, strict=True)
    ]
    scored = rows.select(key, size.cast("long").alias("n_tokens"), F.array(*scores).alias("_s"))
    odds = F.transform("_s", lambda s: F.exp(s - F.array_max("_s")))
    total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    return scored.select(key, "n_tokens", F.transform(odds, lambda o: o / total).alias("posterior"))


def mixing_rates(
    members: DataFrame,
    domains: Domains,
    targets: dict[str, float],
    most: float = 1.0,
    tolerance: float = 1e-3,
    steps: int = 60,
    leading: str | None = None,
) -> DataFrame:
    """``members`` with the ``rate`` at which to take each document.

    ``targets`` are token shares by domain (a missing one is 0). The mixture is as
    large as the scarcest domain allows at the highest rate ``most``. A gradient
    step moves one multiplier per domain by its relative error; a document's rate
    follows from the multipliers by its posterior, cut to [0, ``most``]. An empty
    table stays empty. Without domains, every document is taken at ``most``.

    With a ``leading`` domain, its documents are all taken at ``most``, however
    scarce the others are. The targets of the others are then upper limits of
    their shares in the mixture. A leading domain without a target or without
    labelled documents cannot lead.
    """
    if not domains.names:
        return members.withColumn("rate", F.lit(float(most)))
    members = cut_lineage(members)
    kinds = range(len(domains.names))
    posterior = [F.col("posterior")[k] for k in kinds]

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("n_tokens") * p) for p in posterior]
        return [value or 0.0 for value in members.agg(*sums).first()]

    held = totals(F.lit(float(most)))
    wanted = [float(targets.get(name, 0.0)) for name in domains.names]
    wanted = [w / (sum(wanted) or 1.0) for w in wanted]
    size = min([h / w for h, w in zip(held, wanted, strict=True) if w], default=0.0)
    lead = next((k for k in kinds if domains.names[k] == leading and wanted[k]), None)
    if lead is not None:
        size = held[lead] / wanted[lead]
    goal = [w * size for w in wanted]
    pull = [most * g / h if h else 0.0 for g, h in zip(goal, held, strict=True)]
    if lead is not None:
        pull = [most if k == lead else min(x, most) for k, x in enumerate(pull)]
    rate = F.lit(0.0)
    for _ in range(steps):
        rate = sum((p * x for p, x in zip(posterior, pull, strict=True)), F.lit(0.0))
        rate = F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(most)))
        sums = totals(rate)
        if lead is not None:
            size = sum(sums)
            goal = [w * size for w in wanted]
        off = [a - g for a, g in zip(sums, goal, strict=True)]
        if lead is not None:
            # What is taken whole has no more to give.
            off = [0.0 if k == lead or (pull[k] >= most and off[k] < 0) else off[k] for k in kinds]
        if max(map(abs, off), default=0.0) <= tolerance * max(size, 1e-9):
            break
        pull = [x - most * o / h if h else x for x, o, h in zip(pull, off, held, strict=True)]
        if lead is not None:
            pull = [min(x, most) for x in pull]
    return members.withColumn("rate", rate)


def taken(key: str, rate: str = "rate", seed: int = 29) -> Column:
    """Whether a document is taken at its rate: its key's own draw decides."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(2.0**53) < F.col(rate)
