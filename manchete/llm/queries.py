"""Named queries over the tables in a folder: (spark, root) to a DataFrame.

Each applies one operation, with its production settings, to a whole table and
adds the digests by which results can be compared without their full contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import (
    byte_pairs,
    fingerprints,
    languages,
    main_text,
    mixing,
    near_duplicates,
    prefix_trie,
    repeated_passages,
    shards,
    successors,
    text_scores,
    token_counts,
    whitening,
)
from manchete.llm import nearest_vectors as vectors
from manchete.session import cut_lineage


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", *columns)


def _bytes(text: str = "text") -> Column:
    return F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level BPE ids and back, as digests."""
    made = byte_pairs.encode_texts(_documents(spark, root, "text"), decoded="decoded", keep_text=False)
    return made.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without the site's template."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    made = main_text.main_texts(pages.withColumn("host", host))
    return made.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Tokens per document, and whether they exceed a model's context of ``limit``."""
    counted = token_counts.count_tokens(_documents(spark, root, "text"))
    return counted.select(
        "doc_id",
        _bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of equal row counts and equal source shares."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _documents(spark, root, "source", "text").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    total = _documents(spark, root).count()
    return shards.assign_shards(rows, 8, rows=total).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, tried on an edited copy and on the next document.

    The edited copy has its last quarter replaced by the start of the next
    document, so a good fingerprint is near the copy and far from that document.
    """
    rows = _documents(spark, root, "text").withColumn("text", F.coalesce("text", F.lit("")))
    rows = successors.with_next(rows, "doc_id", "text", "next_text")
    edited = F.expr(
        "substring(text, 1, n_chars - n_chars div 4) || substring(next_text, 1, n_chars div 4)"
    )
    rows = rows.withColumn("n_chars", F.length("text")).withColumn(
        "edited", F.when(F.col("n_chars") >= 4, edited).otherwise(F.col("text"))
    )
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    made = fingerprints.compare_texts(rows, "text", "edited", "next_text")
    return made.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, by Euclidean distance."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return vectors.nearest(rows, "vec_id % 100 = 0")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(_documents(spark, root, "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the passages that earlier documents hold, as digests."""
    docs = _documents(spark, root, "text")
    made = repeated_passages.remove_repeats(docs, rows=_documents(spark, root).count())
    return made.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    docs = _documents(spark, root, "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    chain = languages.train(docs.where(~held_out))
    made = languages.label_languages(docs.select("doc_id", "text"), chain, keep_text=False)
    return made.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


TARGET_SHARES = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
"""Token shares of a training mixture by the kind of document."""

LEADING_DOMAIN = "good"
"""The kind that is taken whole; the shares of the others are upper limits."""


def labelled_domains(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents with their domain: toxic, or else good or poor."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
    return spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", F.when(F.col("quality") == 0, kind.otherwise("poor")).otherwise(kind).alias("domain")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rate of every document in a mixture of good, poor and toxic tokens."""
    docs = _documents(spark, root, "text")
    domains = mixing.fit_domains(docs, labelled_domains(spark, root))
    members = mixing.domain_posteriors(docs, domains)
    rates = mixing.mixing_rates(members, domains, TARGET_SHARES, leading=LEADING_DOMAIN)
    shares = [F.col("posterior")[k].alias(f"p_{n}") for k, n in enumerate(domains.names)]
    return rates.select("doc_id", "n_tokens", *shares, "rate", mixing.taken("doc_id").alias("taken"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of every vector on its eight main components.

    Vectors are taken in steps of 1/1024, so that their sums are exact.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    rows = whitening.usable_vectors(rows, "embedding").select("vec_id", steps.alias("steps"))
    fitted = whitening.fit(rows, "steps")
    error = whitening.identity_error(rows, "steps", fitted)
    explained = [float(v / fitted.total) for v in fitted.variances]
    made = whitening.add_whitened(rows, "steps", fitted)
    return made.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _branched(turns: DataFrame, conversations: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Conversations as branches of the first one of their ``family`` of neighbouring ids.

    Up to ``most`` of their first turns, as many as a checksum of the id says, are
    replaced by those of that first conversation.
    """
    first = F.col("conv_id") - F.col("conv_id") % family
    count = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    starts = turns.where((F.col("conv_id") == first) & (F.col("place") <= most)).groupBy(
        F.col("conv_id").alias("first")
    ).agg(F.sort_array(F.collect_list(F.struct("place", "mark", "chars"))).alias("start"))
    plans = conversations.select("conv_id", first.alias("first"), count.cast("int").alias("count"))
    plans = plans.join(starts, "first", "left").select(
        "conv_id", "count", F.coalesce(F.slice("start", 1, F.col("count")), F.array()).alias("start")
    )
    own = turns.join(plans.select("conv_id", "count", F.size("start").alias("given")), "conv_id")
    own = own.where(F.col("place") > F.col("count")).withColumn("place", F.expr("place - count + given"))
    return own.select(turns.columns).unionByName(plans.select("conv_id", F.inline("start")))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, branched so that neighbours share their start."""
    rows = spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = cut_lineage(prefix_trie.ordered_turns(rows))
    ids = rows.select("conv_id").distinct()
    return prefix_trie.trie_nodes(_branched(turns, ids), ids)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 chance of every document; a seventh of them is held out from training."""
    docs = _documents(spark, root, "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    made = text_scores.score_texts(docs, docs.where(~held_out))
    return made.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
