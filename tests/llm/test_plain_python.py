"""Corpus operators against direct computations in plain Python, on random and odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from storeloom.llm import line_dedup, mixing, secret_scan

RANDOM = random.Random(11)
#: Invented words, some with the marks and blanks that rules look at.
PARTS = ["red", "river", "Ünit", "#tag", "a|b", "5%", "<p>", "stone", "\n", "\n\n", "\t", " ", "中文", "of", "  "]


def test_secret_patterns(spark):
    """All keys here are random letters made up for the test."""
    pieces = ["password", "API_KEY", "apikey", "Secret", "token", '"', "'", " ", ":", "=", "=>", "AKIA", "é", "\n", "0123456789abcdef" * 2]
    keys = ["".join(RANDOM.choices("ABCDEF0123456789abcdef+/_.-", k=RANDOM.choice([4, 8, 20, 40]))) for _ in range(30)]
    rows = [(i, "".join(RANDOM.choices(pieces + keys, k=40))) for i in range(300)] + [(900, None), (901, "")]
    rules = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    ]
    found = {r.doc_id: r for r in secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, rule, group, least) in enumerate(rules)
                 for m in rule.finditer(text or "") if len(m.group(group)) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert found[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        counts = Counter(kind for *_, kind in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert set(listed) <= set(found[i].spans.split(","))


def test_similar_lines_match_all_pairs(spark):
    base = ["".join(RANDOM.choices("abcdefgh ", k=RANDOM.choice([12, 60, 200]))).strip() or "x" for _ in range(60)]
    lines = list(base)
    for line in base * 4:
        at = RANDOM.randrange(len(line))
        lines.append(line[:at] + RANDOM.choice(["", "é", "zz"]) + line[at + 1 :])
    lines = [line.strip() or "x" for line in lines]
    sets = [{line[i : i + 5] for i in range(max(1, len(line) - 4))} for line in lines]
    group = list(range(len(lines)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = defaultdict(set)
    for i, g in enumerate(group):
        expected[g].add(i)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = defaultdict(set)
    for r in line_dedup.find_repeated_lines(docs).collect():
        found[r.line_group].add(r.doc_id)
        assert r.kept == (r.doc_id == min(expected[group[r.doc_id]]))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_mixture_weights(spark):
    sizes = {"large": 900, "middle": 300, "small": 100}
    rows = [(k * 10_000 + i, "five words in each text", name) for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    exponent = 1 - math.log(2.5) / math.log(9)
    total = sum(n**exponent for n in sizes.values())
    counts, weights = Counter(), {}
    for r in mixing.mix_sources(docs, most_passes=2.5).collect():
        counts[r.source] += 1
        weights[r.source] = r.weight
    for name, n in sizes.items():
        assert weights[name] == pytest.approx(n**exponent / total, abs=1e-4)
        assert abs(counts[name] - n * (900 / n) ** (1 - exponent)) <= 1
