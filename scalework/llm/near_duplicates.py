"""Near-duplicate documents: MinHash signatures in an inverted join, links confirmed on the full shingle sets.

Documents with equal shingle sets form a class, and one of them stands for it.
Each signature coordinate and its value is a posting list of classes. Classes
are compared with one leader of each list they share, never all with all; the
exact similarities to the leaders then rule out most of the pairs that are
left between components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalework.llm.batches import map_texts
from scalework.session import cut_lineage

COORDINATES = 32
# Of 32 coordinates, two sets with a similarity of 0.8 agree on fewer than 12 about once in a million pairs.
LEAST_MATCHES = 12
PARITY_WORDS = 32
_EDGES_PER_TASK = 200_000
_ODD = np.random.default_rng(20240229).integers(1, 2**63, (4, COORDINATES), dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one run, no words give none.

    Words are separated by ASCII white space and A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    if not n:
        return hashes
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ hashes[i : len(hashes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> list[int]:
    """The smallest 32-bit value of each coordinate's hash function over a set that is not empty."""
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14), None] * _ODD[0]
        low = np.minimum(low, ((part ^ part >> np.uint64(32)) * _ODD[1]).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32).tolist()


def parity(hashes: np.ndarray) -> list[int]:
    """``PARITY_WORDS`` 64-bit words with a bit for each range of hashes: whether an odd number of a set's are in it.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def sketch(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, and, null for an empty set, ``set_key`` (a digest of the whole set), ``signature`` and ``parity``."""
    def start():
        def run(text: str | None) -> tuple:
            found = shingles(text, shingle_words)
            if not len(found):
                return 0, None, None, None
            return len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), signature(found), parity(found)

        return run

    return map_texts(docs, id_column, text_column, start, "n_shingles long, set_key string, signature array<int>, parity array<long>")


def posting_lists(classes: DataFrame) -> DataFrame:
    """Coordinate-value pairs (``list``) under which a class must meet every class that agrees with it often enough.

    A class is posted under its rarest pairs, all but the ``LEAST_MATCHES`` - 1
    most frequent: classes with that many agreements share one of these.
    Pairs that occur once meet nobody and are skipped.
    """
    pairs = classes.select("id", F.posexplode("signature").alias("place", "value")).select(
        "id", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value")).alias("list"))
    shared = pairs.join(pairs.groupBy("list").agg(F.count("*").alias("n")).filter("n > 1"), "list")
    own = shared.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "list"))).alias("pairs"))  # at most one per coordinate
    rare = own.select("id", F.explode(F.slice("pairs", F.lit(1), F.greatest(F.size("pairs") - LEAST_MATCHES + 1, F.lit(0)))).alias("pair"))
    return rare.select("id", F.col("pair.list").alias("list"))


def compare(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similarity of each pair (``a``, ``b``) whose signatures agree often enough, and whether it makes a ``link``."""
    side = lambda name, frame, column: frame.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))
    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    likely = (pairs.join(side("a", classes, "signature"), "a").join(side("b", classes, "signature"), "b")
              .filter(agree >= LEAST_MATCHES).select("a", "b"))
    both = likely.join(side("a", sets, "shingles"), "a").join(side("b", sets, "shingles"), "b")
    sized = both.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"),
                        (F.size("shingles_a") + F.size("shingles_b")).alias("sizes"))
    union = F.col("sizes") - F.col("common")
    return sized.select("a", "b", (F.col("common") / union).alias("similarity"), (F.col("common") * 100 >= union * percent).alias("link"))


def connected(links: DataFrame) -> DataFrame:
    """Each linked ``id`` with the smallest id that it is connected to (``component``), itself included.

    Neighbours are tied to the smallest of them, in turn over the larger and
    the smaller ones, until nothing changes. The number of turns grows with the
    logarithm of the longest chain. Every turn is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).filter("id != low").distinct()
    seen = None
    while True:
        edges = cut_lineage(edges)
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first())
        if state == seen:
            return edges.groupBy("id").agg(F.min("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        seen = state
        # Sized by the count just made: a small graph isn't spread over hundreds of tasks at every shuffle.
        tasks = 1 + state[0] // _EDGES_PER_TASK
        edges = edges.coalesce(tasks)
        ways = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = ways.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("least"))
        large = ways.join(least, "id").filter("low > id").select(F.col("low").alias("id"), F.col("least").alias("low")).coalesce(tasks)
        least = large.groupBy("id").agg(F.min("low").alias("least"))
        tied = large.join(least, "id").coalesce(tasks)
        edges = (tied.select("id", F.col("least").alias("low")).unionByName(tied.select(F.col("low").alias("id"), F.col("least").alias("low")))
                 .filter("id != low").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Component of every document under links of at least ``percent`` similarity (Jaccard, of word shingles).

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id that the
    document is connected to, its own included) and ``kept`` (the document is
    that one). Texts without words, null ones too, are linked with nothing.
    ``percent`` must be at least 80, for which the signatures are made. Rows
    without an id join the component of their equals but are never kept.
    """
    if percent < 80:
        raise ValueError("the signatures are made for a similarity of at least 80 percent")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    sketches = cut_lineage(sketch(texts, shingle_words, "id"))
    classes = cut_lineage(sketches.filter("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
        F.first("parity").alias("parity")))
    lists = posting_lists(classes).join(classes.select("id", "copies", "size"), "id")
    # The class with the most copies leads a list: edited copies are mostly made from it.
    leaders = lists.groupBy("list").agg(F.max(F.struct("copies", (-F.col("id")).alias("id"))).alias("top"), F.count("*").alias("n")).filter("n > 1")
    posted = cut_lineage(lists.join(leaders.select("list", (-F.col("top.id")).alias("leader")), "list").select("list", "id", "size", "leader"))

    def start():
        return lambda text: (shingles(text, shingle_words).view(np.int64).tolist(),)

    wanted = texts.join(posted.select("id").distinct(), "id", "left_semi")
    sets = cut_lineage(map_texts(wanted, "id", "text", start, "shingles array<long>"))
    first = cut_lineage(compare(posted.filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct(), classes, sets, percent))
    found = connected(first.filter("link"))

    second = compare(_open_pairs(posted, first, found, classes, percent), classes, sets, percent)
    more = cut_lineage(second.filter("link"))
    if not more.isEmpty():
        found = connected(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more.select("a", "b")))
    roots = classes.select("set_key", "id").join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(roots, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _open_pairs(posted: DataFrame, compared: DataFrame, found: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a list but no component and that the known similarities don't rule out.

    One side is always outside the component of the list's leader. Jaccard
    distance obeys the triangle inequality, so two classes whose distances to
    the leader differ by more than the limit cannot be linked. Neither can sets
    whose parities show too many differences.
    """
    root = lambda name: found.select(F.col("id").alias(name), F.col("component").alias(f"{name}_root"))
    known = compared.select(F.col("a").alias("id"), F.col("b").alias("leader"), (1 - F.col("similarity")).alias("far"))
    rows = (posted.join(known, ["id", "leader"], "left").join(root("id"), "id", "left").join(root("leader"), "leader", "left")
            .select("list", "id", "size", F.when(F.col("id") == F.col("leader"), 0.0).otherwise(F.col("far")).alias("far"),
                    F.coalesce("id_root", "id").alias("root"), F.coalesce("leader_root", "leader").alias("main"), "leader"))
    open_lists = rows.filter("root != main").select("list").distinct()
    words = [F.col("parity")[i].alias(f"p{i}") for i in range(PARITY_WORDS)]
    rows = rows.join(open_lists, "list", "left_semi").join(classes.select("id", *words), "id")
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("id", "size", "far", "root", *(f"p{i}" for i in range(PARITY_WORDS)))]
    a = rows.filter("root != main").select("list", *side("a"))
    b = rows.filter("id != leader").select("list", *side("b"))
    apart = F.coalesce(F.abs(F.col("a_far") - F.col("b_far")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    # A similarity of p/100 leaves (100 - p) / (100 + p) of both sizes together as differences.
    differences = F.expr(" + ".join(f"bit_count(a_p{i} ^ b_p{i})" for i in range(PARITY_WORDS)))
    few = differences * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)
    pairs = a.join(b, "list").filter((F.col("a_root") != F.col("b_root")) & apart & few)
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
