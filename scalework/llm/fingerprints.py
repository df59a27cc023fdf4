"""I-Match fingerprints: hashes of the terms that a document shares with subsets of a mid-frequency lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.operators.ranking import with_position

TERM_BITS = 18  # terms are counted by hash, so the lexicon is a bitmap of this fixed size
SUBSETS = 64
_LEVELS = 24


def term_hashes(text: Column) -> Column:
    """A 64-bit hash of every distinct word of a text; words are runs of letters and digits in lower case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least_share: float = 0.0005, most_share: float = 0.05, text_column: str = "text") -> Column:
    """The terms that occur in between two shares of all documents, as a bitmap: an array of 64-bit words.

    Terms are counted under ``TERM_BITS`` bits of their hash, so the counts,
    the shuffle of each task and the bitmap have a fixed greatest size,
    whatever the vocabulary. Rare words that share a bit add up to a small
    share of the documents, below the band.
    """
    slots = docs.select(F.explode(term_hashes(docs[text_column])).alias("term")).select(
        F.col("term").bitwiseAND((1 << TERM_BITS) - 1).alias("slot"))
    total = docs.count()
    kept = slots.groupBy("slot").count().filter(F.col("count").between(least_share * total, most_share * total))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = {r["word"]: r["bits"] for r in kept.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()}
    return F.expr("array(" + ",".join(f"{b}L" if (b := words.get(i, 0)) > -(2**63) else "shiftleft(1L, 63)" for i in range(1 << TERM_BITS - 6)) + ")")


def _in_lexicon(term: Column, lexicon_bits: Column) -> Column:
    word = F.get(lexicon_bits, F.shiftright(term.bitwiseAND((1 << TERM_BITS) - 1), 6).cast("int"))
    return F.getbit(word, term.bitwiseAND(63)) == 1


def subset_hashes(terms: Column) -> Column:
    """Subset number and hash of each lexicon subset from which there are terms, as text of six digits each.

    The terms are sorted, with the subset they are dealt to in front, so that
    one pass hashes each subset's terms together.
    """
    dealt = F.array_sort(F.transform(terms, lambda h: F.struct(F.shiftright(h, 20).bitwiseAND(SUBSETS - 1).alias("subset"), h.alias("term"))))
    entry = lambda s: F.when(s["subset"] < 0, "").otherwise(
        F.concat(F.lpad(F.hex(s["subset"]), 2, "0"), F.lpad(F.hex(s["hash"].bitwiseAND(0xFFFF)), 4, "0")))

    def add(state: Column, x: Column) -> Column:
        same = state["subset"] == x["subset"]
        return F.struct(x["subset"].alias("subset"), F.xxhash64(F.when(same, state["hash"]).otherwise(F.lit(0).cast("long")), x["term"]).alias("hash"),
                        F.when(same, state["done"]).otherwise(F.concat(state["done"], entry(state))).alias("done"))

    start = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("done"))
    return F.aggregate(dealt, start, add, lambda state: F.concat(state["done"], entry(state)))


def with_fingerprint(docs: DataFrame, lexicon_bits: Column, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """All rows and columns of ``docs`` and each text's fingerprint; equal texts have equal ones, null counts as empty.

    A fingerprint ends with one hash of all terms that the text has in the
    lexicon, so any change to them changes it; a text without such terms has a
    hash of all its words there, and one without words has none. In front are
    hashes for random subsets of the lexicon, which tell how alike two texts
    are. The lexicon is dealt into ``SUBSETS`` of them. For a long text it is
    first halved at random, again and again, until few of its terms share a
    subset: that is the text's level. The hashes of its level and of the next
    one are kept.
    """
    # What later steps use more than once is a column of its own step, so that it is worked out once.
    out = docs.withColumn("_terms", term_hashes(F.coalesce(docs[text_column], F.lit(""))))
    out = out.withColumn("_level", F.least(F.greatest(F.floor(F.log2(F.size("_terms") / F.lit(0.75 * SUBSETS))), F.lit(0)), F.lit(_LEVELS)).cast("int"))
    # Hashes are spread evenly over all longs: those below a limit are a random part of the lexicon.
    limit = lambda more: F.when(F.col("_level") + more == 0, F.lit(2**63 - 1)).otherwise(
        F.lit(-(2**63 - 1)) + F.pow(F.lit(2.0), 64 - F.col("_level") - more).cast("long"))
    out = out.withColumns({"_here": limit(0), "_next": limit(1)})
    out = out.withColumn("_known", F.array_sort(F.filter("_terms", lambda h: _in_lexicon(h, lexicon_bits))))
    part = lambda most: subset_hashes(F.filter("_known", lambda h: h <= F.col(most)))
    words = F.array_sort(F.array_remove("_terms", F.xxhash64(F.lit(""))))
    whole = F.when(F.size("_known") > 0, F.hex(F.xxhash64("_known"))).when(F.size(words) > 0, F.hex(F.xxhash64(words))).otherwise("")
    made = F.concat_ws(".", F.col("_level"), part("_here"), part("_next"), whole)
    return out.withColumn(name, made).drop("_terms", "_level", "_here", "_next", "_known")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes on which two fingerprints agree: that of all terms, and those of the subsets where either document has terms.

    Subsets are compared at a level that both have; documents whose word counts
    are too far apart for that have a likeness of 0. Only equal fingerprints have 1.
    """
    level = lambda f: F.substring_index(f, ".", 1).cast("int")
    top = F.greatest(level(a), level(b))
    entries = lambda f: F.regexp_extract_all(F.get(F.split(f, r"\."), top - level(f) + 1), F.lit(".{6}"), F.lit(0))
    subsets = lambda e: F.transform(e, lambda x: F.substring(x, 1, 2))
    whole = lambda f: F.substring_index(f, ".", -1)
    used = F.size(F.array_union(subsets(entries(a)), subsets(entries(b)))) + 1
    same = F.size(F.array_intersect(entries(a), entries(b))) + (whole(a) == whole(b)).cast("int")
    return F.when(a == b, 1.0).when(F.abs(level(a) - level(b)) > 1, 0.0).otherwise(same / used)


def edit_check(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints hold when the last third of a text is replaced.

    The last third of each text's characters gives way to the beginning of the
    next text, in descending order of the id; the last document is followed by
    the first. Returns a row per document: ``n_chars``, the edited text's
    digest, both fingerprints, and the likeness of the text's own fingerprint
    to that of its edited text and to that of the next document. Null texts
    count as empty and null ids come last. Texts that share an id follow each
    other by their digests, and rows that repeat both are one document to the others.
    """
    texts = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    bits = lexicon(texts)
    # A digest with the id behind it tells documents apart, so that only these are sorted and not the texts.
    texts = texts.withColumn("key", F.concat_ws(":", F.md5("text"), F.col("id").cast("string")))
    order = with_position(texts.select("id", "key", F.length("text").alias("n")).distinct(), [F.col("id").desc_nulls_last(), F.col("key")])
    total = order.count()
    before = F.when(F.col("position") == 1, F.lit(total)).otherwise(F.col("position") - 1)
    links = order.select(F.col("key").alias("giver"), before.alias("position")).join(
        order.select("position", "id", F.col("key").alias("taker"), F.floor(F.col("n") / 3).cast("int").alias("part")), "position")
    # Both joins below read the same columns by the same key, so texts are fingerprinted and shuffled once.
    marked = with_fingerprint(texts.select("key", "text"), bits)
    given = marked.join(links, F.col("key") == F.col("giver")).select(
        "id", "taker", "part", F.substring("text", F.lit(1), F.col("part")).alias("tail"), F.col("fingerprint").alias("next_fingerprint"))
    given = given.dropDuplicates(["taker"])
    n = F.length("text")
    edited = marked.join(given, F.col("key") == F.col("taker")).select(
        "id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), n - F.col("part")), "tail").alias("edited"))
    both = with_fingerprint(edited, bits, "edited", "edited_fingerprint")
    return both.select(F.col("id").alias(id_column), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
