"""Find benchmark passages in training texts by winnowed fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.shared import stage

#: A word: characters other than ASCII controls, spaces, punctuation and (after lower-casing) capitals.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _range(last: Column) -> Column:
    """0 to ``last``, empty if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


#: Low bits of a packed print that hold its place; texts may have that many words.
PLACE_BITS = 26


def _prints(w: Column, k: int, width: int) -> Column:
    """Winnowed prints of a text: hash, place, and the words around it that a span could take in.

    Each position's hash of ``k`` words is packed above its place, so the
    smallest of ``width`` neighbours also tells where it stands; of equal hashes
    the first one counts.
    """
    reach = width - 1
    packed = F.transform(_range(F.size(w) - k), lambda i: F.shiftleft(F.xxhash64(*[F.get(w, i + j) for j in range(k)]), PLACE_BITS).bitwiseOR(i.cast("long")))
    kept = F.transform(F.array(packed), lambda g: F.array_distinct(F.transform(_range(F.size(g) - width), lambda i: F.least(*[F.get(g, i + j) for j in range(width)]))))
    at = lambda p: p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    back = lambda p: F.least(at(p), F.lit(reach))
    return F.transform(F.get(kept, F.lit(0)), lambda p: F.struct(F.shiftrightunsigned(p, PLACE_BITS).alias("hash"), at(p).alias("at"), F.slice(w, at(p) - back(p) + 1, back(p) + k + reach).alias("near")))


def find_passages(docs: DataFrame, items: DataFrame, span: int = 10, k: int = 5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return one row per document: id, n_words, n_hit, items (array of strings).

    A document word is hit if it lies in ``span`` consecutive words that also
    stand in an item; an item of fewer words counts as a whole. From each
    ``span - k + 1`` neighbouring hashes of ``k`` words the smallest is kept, so
    a shared span always shares a kept hash. Each shared hash is extended word
    by word to both sides and counts from ``span`` words on. Prints carry the
    words around them, so texts are read once and never moved.

    Null and empty texts have no words and no hits. Rows that repeat an id are
    judged as one document: any hit counts, the longest text gives n_words.
    Repeated items count once, items without an id are hit but not listed.
    All other columns are ignored.
    """
    width = span - k + 1
    asked = stage(items.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text)).alias("w")).where("size(w) > 0").distinct(), "items")
    short = asked.where(F.size("w") < span)
    there = asked.where(F.size("w") >= span).select("item", F.explode(_prints(F.col("w"), k, width)).alias("p")).select("item", F.col("p.hash").alias("i_hash"), F.col("p.at").alias("i_at"), F.col("p.near").alias("i_near"))
    there = stage(there, "item-prints")

    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    # One more entry keeps the document's size; its negative hash matches nothing and spreads evenly.
    size = F.struct((-1 - F.pmod(F.xxhash64("id"), F.lit(1 << 30))).alias("hash"), F.size("w").alias("at"), F.lit(None).cast("array<string>").alias("near"))
    here = texts.select("id", F.explode(F.array_append(_prints(F.col("w"), k, width), size)).alias("p")).select("id", "p.*")
    both = stage(here.join(there, F.col("hash") == F.col("i_hash"), "left").where("i_hash is not null or hash < 0").drop("i_hash"), "shared-prints")
    seen = both.where("hash < 0").groupBy("id").agg(F.max("at").alias("n_words"))
    hits = _extend(both.where("hash >= 0"), k, span)

    lengths = sorted(r.n for r in short.select(F.size("w").alias("n")).distinct().collect())  # fewer than `span` values
    for n in lengths:
        whole = short.where(F.size("w") == n).select("item", F.array_join("w", " ").alias("passage"))
        grams = F.transform(_range(F.size("w") - n), lambda i: F.array_join(F.slice(F.col("w"), i + 1, F.lit(n)), " "))
        places = texts.select("id", F.posexplode(grams).alias("start", "here"))
        hits = hits.union(places.join(whole, F.col("here") == F.col("passage")).select("id", "item", "start", F.col("start") + n))
    hits = stage(hits.distinct(), "hits")

    covered = hits.select("id", "start", "end").distinct().select("id", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    found = hits.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    seen = seen.join(found.withColumnRenamed("id", "_found"), F.col("id").eqNullSafe(F.col("_found")), "left")
    return seen.join(covered.withColumnRenamed("id", "_covered"), F.col("id").eqNullSafe(F.col("_covered")), "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _extend(both: DataFrame, k: int, span: int) -> DataFrame:
    """Lengthen each shared print to both sides while words agree; keep what reaches ``span`` words."""
    reach = span - k
    steps = F.sequence(F.lit(1), F.lit(reach))

    def part(at: str, near: str) -> tuple[Column, Column, Column]:
        back = F.least(F.col(at), F.lit(reach))
        return F.slice(near, F.lit(1), back), F.slice(near, back + 1, F.lit(k)), F.slice(near, back + k + 1, F.lit(reach))

    def agree(a: Column, b: Column, start) -> Column:
        return F.size(F.filter(steps, lambda n: (n <= F.size(a)) & (n <= F.size(b)) & (F.slice(a, start(n), n) == F.slice(b, start(n), n))))

    (left, mid, right), (i_left, i_mid, i_right) = part("at", "near"), part("i_at", "i_near")
    spans = both.where(mid == i_mid).select("id", "item", "at", agree(left, i_left, lambda n: -n).alias("back"), agree(right, i_right, lambda n: F.lit(1)).alias("on"))
    return spans.where(F.col("back") + F.col("on") + k >= span).select("id", "item", (F.col("at") - F.col("back")).alias("start"), (F.col("at") + k + F.col("on")).alias("end"))
