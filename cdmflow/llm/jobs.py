"""Text jobs over a folder of tables; each takes (spark, input_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.llm import discriminant, ftrl, html_text, licenses, mixing, negatives, pivots, simhash, suffix_tree, trie, url_filter, warc, winnowing
from cdmflow.llm.shared import new_folder, table

#: Documents from this probability of good quality on are kept.
QUALITY = 0.3
#: Documents from this probability of toxicity on are rejected.
TOXICITY = 0.5
#: Levels of the mixture as SQL; the source that crawls the open web is one domain, all others are curated.
LEVELS = {"domain": "case when source in ('src0') then 'crawl' else 'curated' end", "lang": "lang", "source": "source"}
#: Share of tokens among siblings of the mixture's tree.
SHARES = {("crawl",): 0.4, ("curated",): 0.6} | {(d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}

#: What is known about hosts and paths; all other URLs are judged by the models learned from these.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    files = warc.write(table(spark, input_dir, "pages"), new_folder(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    read = warc.read(files)
    return read.select(page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = table(spark, input_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicates among embeddings of the same label."""
    found = pivots.near_duplicates(table(spark, input_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def judged_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by models of what the rules allow and block."""
    host, path = url_filter.host_and_path(F.col("url"))
    pages = table(spark, input_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES)
    pages = pages.withColumn("rule", rule).withColumn("verdict", verdict)
    model = url_filter.fit(pages.where("rule is not null").select(F.concat("host", "path").alias("url"), "verdict"))
    other = F.when(url_filter.accepted(F.concat("host", "path"), model), "allow").otherwise("block")
    return pages.select("page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"))


def text_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log10 probability of every document by word counts and by a suffix tree, learned from six of seven documents."""
    docs = table(spark, input_dir, "documents")
    tree, vocabulary = suffix_tree.fit(docs.where(~held_out(7, 2)).select("text"))
    scored = suffix_tree.score(docs, tree, vocabulary)
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of all training, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = table(spark, input_dir, "documents")
    model = discriminant.fit(docs.where(~held_out(5, 0)), table(spark, input_dir, "labels"), "quality")
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), discriminant.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = table(spark, input_dir, "documents")
    model = ftrl.fit(docs.where(~held_out(5, 0)), table(spark, input_dir, "labels"), "toxic")
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), ftrl.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY).cast("int"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, input_dir, "documents"), shingle=4, max_bits=4)


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which items."""
    found = winnowing.find_passages(table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"), span=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """The documents of a training mixture with target shares by domain, language and source, and how often to read each."""
    mixed = mixing.mix(table(spark, input_dir, "documents"), LEVELS, SHARES)
    return mixed.select("doc_id", *[F.expr(c).alias(n) for n, c in LEVELS.items()], mixing.count_tokens(F.col("text")).alias("n_tokens"), "copies")


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which licenses each document names, exactly or with small errors, and where."""
    found = table(spark, input_dir, "documents").select("doc_id", licenses.find(F.col("text")).alias("found")).select("doc_id", "found.*")
    exact = F.filter("places", lambda p: p["notice"].isin(*licenses.PHRASES) & (p["errors"] == 0))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    alike = F.transform("places", lambda p: 1 - p["errors"] / F.length(p["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(alike), F.lit(0.0)).alias("score"),
        "places",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined ids of each node, whose rows follow each other."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for prefix, ids in zip(*(batch.column(c) for c in ("prefix", "ends"))):
            text = ",".join(map(str, ids.as_py())).encode()
            if prefix.as_py() == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = prefix.as_py(), hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["of", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["of", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Which beginnings conversations share, what repeating them costs, and a digest of the ids that end at each."""
    nodes, ends = trie.prefix_trie(turns, conversations)
    digests = ends.repartition("prefix").sortWithinPartitions("prefix", "place").mapInArrow(_digests, "of binary, ends_sha256 string")
    return nodes.join(digests, F.col("prefix") == F.col("of"), "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def confusable_vectors(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every 50th vector: alike, but of another label."""
    return negatives.mine(vectors, F.col("vec_id") % 50 == 0)
