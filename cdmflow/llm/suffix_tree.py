"""Score texts by a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm import shared
from cdmflow.llm.shared import same

#: Least count of a sequence that gets a probability of its own.
SEQUENCE_COUNT = 5
#: How far a sequence must diverge from what the shorter context predicts, in nats.
DIVERGENCE = 10.0
#: Words and sequences with at least this share of all tokens, and this count, are looked up in the task, rarer
#: ones by a join. The share bounds what a task holds; an entry of a lower count would save few rows of the join.
FREQUENT, WORTHWHILE = 2.0**-22, 20
#: Codes are marked in a table of 2**MARK_BITS bits; when it fills up, more of them are looked up in vain.
MARK_BITS = 27
#: Sequences that a task counts before it passes the counts on, and bytes that it takes apart at once.
COUNTED, LETTERS = 4_000_000, 1 << 17


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write and read back ``df``; its shuffle files, large for counts of sequences, go once it is written."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return shared.stage(df, name)
    finally:
        conf.set(key, before)


END = np.uint64(xxhash.xxh64_intdigest(b""))
ONE_SPACE = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))
#: A word's code is a polynomial in its bytes: differences of running sums, moved back to the text's start.
FACTOR = 0x9E3779B97F4A7C15
UP, DOWN = (np.cumprod(np.append(np.uint64(1), np.full(LETTERS, f, np.uint64)), dtype=np.uint64) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse; only a single very long word needs more than the prepared ones."""
    if n < len(UP):
        return UP, DOWN
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, t[1], np.uint64)), dtype=np.uint64) for t in (UP, DOWN))


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and code of every word in bytes that end with a space."""
    inner = np.append(False, raw != 32)
    turns = np.flatnonzero(inner[1:] != inner[:-1])
    start, end = turns[::2], turns[1::2]
    up, down = _powers(len(raw))
    sums = np.append(np.uint64(0), np.cumsum((raw + np.uint64(1)) * up[: len(raw)], dtype=np.uint64))
    code = (sums[end] - sums[start]) * down[start]
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return start, end, code ^ (code >> np.uint64(32))


def _pairs(raw: np.ndarray) -> np.ndarray:
    """Each byte with the one before it as one number; a space comes before the first."""
    pairs = raw.astype(np.int32)
    pairs[1:] += raw[:-1].astype(np.int32) << 8
    pairs[0] += 32 << 8
    return pairs


def _coded(batches: Iterator[pa.RecordBatch], column: int = 0, pairs: np.ndarray | None = None, letters: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with the codes of all their tokens in a row, the number of tokens of each text, and how words are spelled.

    Tokens are words between ASCII spaces, A-Z in lower case, then one end for
    each text. Letters are counted in ``pairs``; ``letters`` has the log10
    probability of each after the one before it, and of a word's end.
    """
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in part.column(column)]
            first = np.cumsum([0] + [len(t) + 1 for t in texts])
            raw = np.frombuffer(b" ".join([*texts, b""]).lower().translate(ONE_SPACE), np.uint8)
            codes, starts, spelled, a = [], [], [], 0
            while a < len(raw):
                # Cut after a space, so that memory depends on the longest word and not on the text.
                b = min(len(raw), a + LETTERS)
                while raw[b - 1] != 32:
                    ahead = np.flatnonzero(raw[b : b + LETTERS] == 32)
                    b = b + int(ahead[0]) + 1 if len(ahead) else min(len(raw), b + LETTERS)
                block = raw[a:b]
                start, end, code = _words(block)
                if pairs is not None:
                    pairs += np.bincount(_pairs(block), minlength=len(pairs))
                if letters is not None:
                    sums = np.append(0.0, np.cumsum(letters[_pairs(block)]))
                    spelled.append(sums[end + 1] - sums[start])
                codes.append(code)
                starts.append(start + a)
                a = b
            row = np.searchsorted(first, np.concatenate(starts), "right") - 1 if starts else np.zeros(0, int)
            at = np.arange(len(row)) + row
            out, how = np.full(len(row) + len(texts), END), np.zeros(len(row) + len(texts))
            if codes:
                out[at] = np.concatenate(codes)
            if spelled:
                how[at] = np.concatenate(spelled)
            yield part, out, np.bincount(row, minlength=len(texts)) + 1, how


def _joined(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Code of a sequence from those of the same sequence without its last and without its first word."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + last
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes >> np.uint64(64 - MARK_BITS)
    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _mark(codes: DataFrame) -> np.ndarray:
    """A bit for each code; a code without its bit isn't in the table."""
    at = codes.select(F.shiftrightunsigned("code", 64 - MARK_BITS).alias("at"))
    bits = at.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return marks


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words (``letters`` false), and the pairs of letters in them, with both bytes in one number."""
    held, size, pairs = [], 0, np.zeros(1 << 16, np.int64)

    def out(code, n, letters):
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(np.full(len(n), letters))], ["code", "n", "letters"])

    for _, codes, _, _ in _coded(batches, pairs=pairs):
        held.append(codes)
        size += len(codes)
        if size > COUNTED:
            yield out(*np.unique(np.concatenate(held), return_counts=True), False)
            held, size = [], 0
    if size:
        yield out(*np.unique(np.concatenate(held), return_counts=True), False)
    yield out(np.flatnonzero(pairs), pairs[pairs > 0], True)


def _count_sequences(length: int, marks: np.ndarray):
    """Count sequences of ``length`` words; those without their first or last word must be marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out():
            context, last = (np.concatenate(side) for side in zip(*held))
            codes = _joined(context, last)
            order = np.argsort(codes)
            first = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0))
            at, n = order[first], np.diff(np.append(first, len(order)))
            return pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(last[at].view(np.int64)), pa.array(n.astype(np.int64))], ["context", "last", "n"])

        for _, codes, _, _ in _coded(batches):
            inner = codes != END
            use = np.ones(len(codes), bool)
            for k in range(1, length):
                if k > 1:
                    codes = _joined(codes[:-1], codes[1:])
                use = inner[: len(use) - 1] & use[1:]
            known = _marked(marks, codes)
            use &= known[:-1] & known[1:]
            held.append((codes[:-1][use], codes[1:][use]))
            size += int(use.sum())
            if size > COUNTED:
                yield out()
                held, size = [], 0
        if size:
            yield out()

    return count


def _with_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "last"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(context, last).view(np.int64)), *batch.columns], ["code", *batch.schema.names])


@dataclass
class Tree:
    """What tasks hold of the tree: its size, and the frequent words and sequences, sorted by code.

    ``contexts`` has for each length from one word on the frequent sequences
    and what each adds to a text's log10 probability wherever it occurs. A
    single word adds its factor as a context: the probability that the words
    it predicts itself leave to others. A longer sequence adds how much its last
    word is likelier than after the shorter context, and its own factor.
    """

    total: int
    distinct: int
    discount: float
    words: tuple[np.ndarray, np.ndarray]
    letters: np.ndarray
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    marks: np.ndarray | None = None
    known: np.ndarray | None = None

    def unseen(self, spelled: np.ndarray) -> np.ndarray:
        """Log10 probability of words that were never learned, from how they are spelled.

        They share the probability that discounting took from known words. None
        is likelier than half of the rarest known word.
        """
        total = max(self.total, 1)
        share = np.log10(self.discount * self.distinct / total or 1.0)
        return np.minimum(share + spelled, np.log10((1 - self.discount) / total / 2))


class Lookup:
    """Sorted codes; their first bits say where to look, as codes are spread evenly."""

    BITS = 20

    def __init__(self, codes: np.ndarray):
        self.codes = np.append(codes, np.uint64(2**64 - 1))
        self.start = np.searchsorted(codes, np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS))

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``sought`` stands, and whether it does."""
        at = self.start[(sought >> np.uint64(64 - self.BITS)).astype(np.int64)]
        live = np.flatnonzero(self.codes[at] < sought)
        while len(live):
            at[live] += 1
            live = live[self.codes[at[live]] < sought[live]]
        has = (self.codes[at] == sought) & (at < len(self.codes) - 1)
        return np.where(has, at, 0), has


def _sorted(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select("code", value).toArrow()
    code = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(code)
    return code[order], found[value].to_numpy()[order]


def _grow(shorter: DataFrame, counted: DataFrame, discount: float) -> tuple[DataFrame, DataFrame]:
    """Judge ``counted`` sequences (code, context, last, n) by those one word ``shorter`` (code, n, p).

    ``p`` is the log10 probability of a sequence's last word after the others.
    Returns the sequences (code, n, p, adds) and the contexts (of, factor) of those that diverge.
    """
    context = shorter.select(F.col("code").alias("c"), F.col("n").alias("times"))
    last = shorter.select(F.col("code").alias("l"), F.col("p").alias("old"))
    rows = counted.join(context, same("context", "c")).join(last, same("last", "l"))
    n, expected = F.col("n"), F.col("times") * F.pow(F.lit(10.0), "old")
    far = (n > expected) & (n * F.log(n / expected) - n + expected >= DIVERGENCE)
    rows = stage(rows.select("code", "context", "n", "old", F.when(far, (n - discount) / F.col("times")).alias("new")), "sequences")
    left = lambda part: F.greatest(F.lit(1e-6), F.least(F.lit(1.0), 1 - F.sum(part)))
    factor = F.log10(left(F.col("new")) / left(F.pow(F.lit(10.0), "old")))
    contexts = stage(rows.where("new is not null").groupBy(F.col("context").alias("of")).agg(factor.alias("factor")), "contexts")
    other = F.col("old") + F.coalesce("factor", F.lit(0.0))
    p = F.coalesce(F.log10("new"), other)
    return stage(rows.join(contexts, same("context", "of"), "left").select("code", "n", p.alias("p"), (p - other).alias("adds")), "level"), contexts


def fit(texts: DataFrame, depth: int = 2) -> tuple[Tree, DataFrame]:
    """Learn from all ``texts`` (one string column) with contexts of up to ``depth`` words.

    Returns what tasks hold of the tree, and the whole of it as a written table
    (code, n, adds) of all words and sequences; ``n`` is null for sequences. A
    sequence is in the tree if it occurs ``SEQUENCE_COUNT`` times and diverges
    from what the shorter context predicts, so the tree grows with the corpus.
    Only words and sequences above a share of all tokens reach the driver.
    """
    counts = stage(texts.mapInArrow(_count_words, "code long, n long, letters boolean").repartition("code").groupBy("code", "letters").agg(F.sum("n").alias("n")), "vocabulary")
    vocabulary = counts.where("not letters").drop("letters")
    found = counts.where("letters").toArrow()  # at most 65,536 pairs
    pairs = np.ones(1 << 16)
    pairs[found["code"].to_numpy()] += found["n"].to_numpy()
    pairs[32 * 257] = 1  # a space after another ends no word
    letters = np.log10(pairs.reshape(256, 256) / pairs.reshape(256, 256).sum(axis=1, keepdims=True)).ravel()
    r = vocabulary.agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    total = r.total or 0
    discount = min(0.9, max(0.1, r.once / max(r.once + 2 * r.twice, 1)))
    often = F.col("n") >= max(total * FREQUENT, WORTHWHILE)
    tree = Tree(total, r.distinct, discount, _sorted(vocabulary.where(often), "n"), letters)
    level = vocabulary.withColumn("p", F.log10((F.col("n") - discount) / float(max(total, 1)))).withColumn("adds", F.lit(0.0))
    parts = []
    for length in range(1, depth + 2):
        entries = level.select("code", "n", "p", "adds")
        if length <= depth:
            shorter = level.where(F.col("n") >= SEQUENCE_COUNT)
            counted = texts.mapInArrow(_count_sequences(length + 1, _mark(shorter)), "context long, last long, n long")
            # Tasks have combined what they can, so rows are grouped only once they are dealt out.
            counted = counted.repartition("context", "last").groupBy("context", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= SEQUENCE_COUNT)
            counted = stage(counted.mapInArrow(_with_code, "code long, context long, last long, n long"), "counted")
            level, contexts = _grow(shorter, counted, discount)
            adds = F.col("adds") + F.coalesce("factor", F.lit(0.0))
            entries = stage(entries.join(contexts, same("code", "of"), "left").select("code", "n", "p", adds.alias("adds")), "entries")
        tree.contexts.append(_sorted(entries.where(often & (F.col("adds") != 0)), "adds"))
        if length == 1:
            parts.append(entries.select("code", "n", (F.col("p") + F.col("adds")).alias("adds")))
        else:
            parts.append(entries.where("adds <> 0").select("code", F.lit(None).cast("long").alias("n"), "adds"))
    sequences = reduce(DataFrame.union, parts[1:])
    tree.marks = _mark(sequences)
    tree.known = _mark(vocabulary)
    return tree, parts[0].union(sequences)


def score(docs: DataFrame, tree: Tree, vocabulary: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``base_score`` is the log10 probability of the text's tokens by add-one
    smoothed word counts, ``score`` that by the tree: the longest context in it
    decides, and where that has no probability of its own for a word, the next
    shorter one does, times its factor. Words that were never learned share the
    probability that discounting took from known ones, by their letters. Frequent words and
    sequences are looked up in the task, all rarer ones by a join with the
    ``vocabulary``. Null and empty texts have one token, the end. Repeated rows stay.
    """
    size = float(tree.total + tree.distinct + 1)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = tree.words
        base, adds = np.log10((counts + 1) / size), np.log10((counts - tree.discount) / max(tree.total, 1))
        adds[np.searchsorted(words, tree.contexts[0][0])] += tree.contexts[0][1]
        row_ids = np.random.default_rng()
        known_words, known_sequences = Lookup(words), [Lookup(c) for c, _ in tree.contexts[1:]]
        for part, codes, n, spelled in _coded(batches, 1, letters=tree.letters):
            row, inner = np.repeat(np.arange(len(n)), n), codes != END
            at, has = known_words.find(codes)
            total = lambda rows, values: np.bincount(rows, values, len(n)).astype(np.float64)
            b, s = total(row[has], base[at[has]]), total(row[has], adds[at[has]])
            seen = np.bincount(row[has], minlength=len(n))
            rest = np.flatnonzero(~has)
            maybe, unseen = _marked(tree.known, codes[rest]), tree.unseen(spelled[rest])
            s += total(row[rest[~maybe]], unseen[~maybe])
            rare = [(row[rest[maybe]], codes[rest[maybe]], unseen[maybe])]
            use = np.ones(len(codes), bool)
            for sequences, (_, more) in zip(known_sequences, tree.contexts[1:]):
                codes, use = _joined(codes[:-1], codes[1:]), inner[: len(use) - 1] & use[1:]
                live = np.flatnonzero(use & _marked(tree.marks, codes))
                at, has = sequences.find(codes[live])
                s += total(row[live[has]], more[at[has]])
                rare.append((row[live[~has]], codes[live[~has]], np.zeros((~has).sum())))
            of, rest, without = (np.concatenate(side) for side in zip(*rare))
            order = np.argsort(of, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(n)))).astype(np.int32)
            each = pa.StructArray.from_arrays([pa.array(rest[order].view(np.int64)), pa.array(without[order].astype(np.float32))], ["code", "unseen"])
            columns = [pa.array(row_ids.integers(2**63, size=len(n))), part.column(0), pa.array(n), pa.array(seen), pa.array(b), pa.array(s), pa.ListArray.from_arrays(ends, each)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(known, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<struct<code: long, unseen: float>>")
    rows = stage(rows, "known-words")
    by_code = rows.select("row", F.inline("rare")).withColumnRenamed("code", "rare").join(vocabulary, same("rare", "code"), "left")
    rest = by_code.groupBy(F.col("row").alias("of")).agg(F.count("n").alias("seen"), F.sum(F.log10((F.col("n") + 1) / F.lit(size))).alias("b"), F.sum(F.coalesce("adds", "unseen")).alias("s"))
    joined = rows.drop("rare").join(rest, same("row", "of"), "left")
    zero = F.lit(0)
    n_known = F.col("n_known") + F.coalesce("seen", zero)
    new = F.col("n_tokens") - n_known
    return joined.select(
        F.col("id").alias(id_col),
        "n_tokens",
        n_known.alias("n_known"),
        (F.col("base_score") + F.coalesce("b", zero) - new * float(np.log10(size))).alias("base_score"),
        (F.col("score") + F.coalesce("s", zero)).alias("score"),
    )
