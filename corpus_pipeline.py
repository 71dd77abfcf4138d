"""A corpus pipeline: raw documents to deduplicated, mixed and tokenized training data.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame that
is written before the next stage reads it. All but the last keep the columns of
the documents. Stages that hand texts to Python limit the size of the session's
Arrow batches, unless it has a limit already; the session keeps that setting.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import byte_pairs, languages, mixing, near_duplicates, repeated_passages
from manchete.llm.queries import LEADING_DOMAIN, TARGET_SHARES, labelled_domains
from manchete.session import fresh_dir

BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000
"""Spark's limit for an Arrow batch, and its value here. By default a batch has up to 10,000 whole texts."""

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage``, whose tasks hold few texts at once in Spark and in Python."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set(BATCH_LIMIT, spark.conf.get(BATCH_LIMIT, str(BATCH_BYTES)))
        return stage(spark, docs, root)

    return run


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document the language that its words speak, as ``lang``.

    Documents without a language, such as empty texts or bare numbers and signs, go. If
    none has a known language to learn from, all stay as they are.
    """
    chain = languages.train(docs)
    if chain is None:
        return docs
    marked = languages.label_languages(docs, chain, language="lang", score="_score")
    return marked.where(F.col("lang") != "und").select(*docs.columns)


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id."""
    return near_duplicates.keep_first(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents with no text left go."""
    cut = repeated_passages.remove_repeats(docs, rest=True)
    # A cut inside a letter leaves bytes that are no text.
    mended = F.trim(F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    text = F.when(F.col("n_removed") > 0, mended).otherwise(F.col("kept").cast("string"))
    made = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[made.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns]).where("text <> ''")


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take all good documents, and others at rates that keep them to their target shares."""
    domains = mixing.fit_domains(docs, labelled_domains(spark, root))
    members = mixing.domain_posteriors(docs, domains)
    rates = mixing.mixing_rates(members, domains, TARGET_SHARES, leading=LEADING_DOMAIN)
    return docs.join(rates.where(mixing.taken("doc_id")).select("doc_id"), "doc_id", "left_semi")


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    made = byte_pairs.encode_texts(docs.select("doc_id", "source", "text"), keep_text=False)
    return made.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each stage's result is a Parquet table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
