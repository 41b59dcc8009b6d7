"""Credentials in texts, by their patterns and by the randomness of their characters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed pattern: name, pattern, group whose length counts, least length.
PATTERNS = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Strings whose randomness is measured.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Words and paths, perhaps with a short number at the end. A random key among them has no separator inside.
WORDLIKE = r"(?i)^[^0-9]*$|^[a-z/_-]+[0-9]{1,4}$"
SEPARATORS = r"[/_-]"
#: Character classes and the least entropy, in bits a character, of a random window of each.
CLASSES = [
    (r"^[0-9]+$", 99.0),
    (r"^[0-9a-f]+$", 3.0),
    (r"^[0-9A-F]+$", 3.0),
    (r"^([a-z]+|[A-Z]+)[0-9]{0,4}$", 3.7),
    (WORDLIKE, 3.8),
    (r"", 3.7),
]
#: Parts of placeholders and alphabets written out; no random window holds one.
HARMLESS = r"(?i)example|placeholder|sample|dummy|xxxx|0123456789|abcdefgh"
#: Date-like identifiers and other strings without letters look random and are harmless.
ALLOWED = r"(?i)^[^a-z]*$"

SPANS = "array<struct<start:int,order:int,end:int,kind:string,hit:string>>"
_FIRST, _SLOTS = ord("+"), ord("z") - ord("+") + 1


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches whose group is long enough, in code points.

    The text between matches comes from splitting at the same pattern, so the lengths
    of both add up to positions.
    """
    rule = F.lit(pattern)
    hits = F.regexp_extract_all(text, rule, F.lit(0))
    held = F.regexp_extract_all(text, rule, F.lit(group))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(hits, F.length).alias("size"),
        held.alias("held"),
        hits.alias("hit"),
    )
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), x["hit"].alias("hit")
        )
        found = F.when(F.length(x["held"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    walked = F.aggregate(lengths, none, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPANS))


def window_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any 20 characters in a row.

    A window's entropy follows from the sum of n * log2(n) over the counts n of its
    characters. One step to the right changes two counts, so only their terms change.
    """
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST)
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - WINDOW)
            more = F.get(state["counts"], new)
            less = F.get(state["counts"], old)
            changed = F.coalesce(old != new, F.lit(True))
            grown = F.when(changed, term(more + 1) - term(more)).otherwise(0.0)
            shrunk = F.when(changed & old.isNotNull(), term(less) - term(less - 1)).otherwise(0.0)
            total = state["total"] + grown - shrunk
            gain = lambda k: F.when(k == new, 1).otherwise(0) - F.when(k == old, 1).otherwise(0)
            counts = F.transform(state["counts"], lambda n, k: n + gain(k))
            full = F.when(i >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], full).alias("best"))

        start = F.struct(
            F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["best"])

    return F.get(F.transform(F.array(codes), slide), F.lit(0))


def looks_random(string: Column) -> Column:
    """Whether some part of a candidate string is as random as a key of its character class and not harmless."""

    def random(part: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(part.rlike(pattern), bits).otherwise(least)
        return F.when((F.length(part) < WINDOW) | part.rlike(ALLOWED), False).otherwise(window_entropy(part) >= least)

    def words(part: Column) -> Column:
        return F.when(part.rlike(WORDLIKE), F.split(part, SEPARATORS)).otherwise(F.array(part))

    return F.exists(F.flatten(F.transform(F.split(string, HARMLESS), words)), random)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in each text of ``docs`` (doc_id, text, ...).

    Returns one row per row of ``docs``: ``secrets``, an array of (start, order, end,
    kind, hit) by start and kind, with positions in code points and ``end`` exclusive;
    ``base``, those with a fixed pattern: ``assign``, ``access`` and ``hex``. Kind
    ``entropy`` marks other random strings that overlap none of them. A null or empty
    text has none. Columns other than doc_id and text are ignored.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    kinds = [_spans(text, kind, k, *rule).alias(kind) for k, (kind, *rule) in enumerate(PATTERNS)]
    random = _spans(text, "entropy", len(PATTERNS), CANDIDATE, 0, WINDOW).alias("candidates")
    found = rows.select("doc_id", *kinds, random)
    found = found.withColumn("base", F.sort_array(F.concat(*[kind for kind, *_ in PATTERNS])))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter("candidates", lambda s: looks_random(s["hit"]) & apart(s))
    return found.select("doc_id", "base", F.sort_array(F.concat("base", added)).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets in each text, without the secrets themselves.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of the patterns' spans, written as in ``spans``) and
    ``spans`` (``kind:start:end`` of all, joined by commas).
    """
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
