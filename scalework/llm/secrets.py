"""Find credentials in text: a trigram index chooses the documents that a pattern is run on."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.llm.matches import found, gaps, positions


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Maximal runs: asking for 24 in the pattern finds the same ones as filtering afterwards.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 32


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams that a match must contain; an empty list if there is none.

    The pattern's syntax tree is walked in order. What is certain so far is
    kept as strings, with a gap (a null character) wherever the text is open.
    """
    def strings(tree) -> list[str]:
        known = [""]
        for kind, value in tree:
            if kind is op.LITERAL:
                more = [chr(value)]
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = [chr(v) for _, v in value]
            elif kind is op.SUBPATTERN:
                more = strings(value[3])
            elif kind is op.BRANCH:
                more = [s for branch in value[1] for s in strings(branch)]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                more = ["", *strings(value[2])]
            elif kind is op.MAX_REPEAT and value[0] > 0:
                more = [s + "\0" for s in strings(value[2])]
            else:
                more = ["\0"]
            if len(known) * len(more) > _MOST_STRINGS:
                more = ["\0"]
            known = [a + b for a, b in product(known, more)]
        return known

    sets = {frozenset(t for i in range(len(s) - 2) if "\0" not in (t := s[i : i + 3].lower())) for s in strings(_parser.parse(pattern))}
    # A set that contains another adds nothing to the choice between them; the empty set leaves no choice at all.
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Inverted index of the given trigrams: a row (``trigram``, ``doc``) for each document that contains one, in any case."""
    lowered = docs.select(docs[id_column].alias("doc"), F.lower(docs[text_column]).alias("text"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))
    return lowered.select("doc", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents (``doc``) that can match a rule, with the ``kinds`` of those rules.

    The postings of a document meet under its id: at most one for each trigram asked for.
    """
    has = lambda t: F.max(F.col("trigram") == t)
    wanted = sorted({t for alternatives in queries.values() for a in alternatives for t in a})
    held = postings.groupBy("doc").agg(*[has(t).alias(f"t{i}") for i, t in enumerate(wanted)])
    flag = {t: F.col(f"t{i}") for i, t in enumerate(wanted)}

    def every(trigrams) -> Column:
        out = F.lit(True)
        for t in sorted(trigrams):
            out = out & flag[t]
        return out

    def either(alternatives) -> Column:
        out = F.lit(False)
        for a in alternatives:
            out = out | every(a)
        return out

    kinds = F.array_compact(F.array(*[F.when(either(a), F.lit(kind)) for kind, a in queries.items()]))
    return held.select("doc", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """All secrets in every text, as column ``secrets``: an array of (start, rank, end, kind), in order.

    ``start`` and ``end`` (exclusive) count code points and ``rank`` is the
    rule's place in ``rules``. Matches of one rule don't overlap; those of
    different rules may. Each rule with mandatory trigrams runs only on the
    documents that the index names for it; the others run on all. Null and
    empty texts have no secrets. Rows with a null or repeated id each get
    their own text's secrets. Other columns are ignored.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    kept = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    if queries:
        trigrams = sorted({t for q in queries.values() for a in q for t in a})
        chosen = candidates(trigram_postings(kept, trigrams, "id"), queries)
        kept = kept.join(chosen, F.col("id").eqNullSafe(F.col("doc")), "left").drop("doc")
    else:
        kept = kept.withColumn("kinds", F.array().cast("array<string>"))
    patterns = {r.kind: ("(?i)" if r.any_case else "") + r.pattern for r in rules}
    for rule in rules:
        on = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        kept = kept.withColumn(f"m_{rule.kind}", F.when(on, found(F.col("text"), patterns[rule.kind])))
    held = lambda rule: F.size(F.coalesce(f"m_{rule.kind}", F.array())) > 0
    kept = kept.select("id", *[f"m_{r.kind}" for r in rules],
                       *[F.when(held(r), gaps(F.col("text"), patterns[r.kind])).alias(f"g_{r.kind}") for r in rules])

    def spans(rank: int, rule: Rule) -> Column:
        long_enough = lambda m: F.length(F.regexp_extract(m["match"], patterns[rule.kind], rule.group)) >= rule.least
        located = F.filter(positions(F.col(f"g_{rule.kind}"), F.col(f"m_{rule.kind}")), long_enough)
        made = F.transform(located, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["match"])).alias("end"), F.lit(rule.kind).alias("kind")))
        return F.when(held(rule), made)

    each = [spans(i, r) for i, r in enumerate(rules)]
    all_spans = F.array_sort(F.flatten(F.array_compact(F.array(*each))))
    return kept.select(F.col("id").alias(id_column), all_spans.alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
