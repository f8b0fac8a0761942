"""Personal data in texts: certain formats by rule, the rest by boosted trees.

E-mail and IP addresses, card and international phone numbers are found by
their formats and checks alone.  For other personal data, generators with high
recall propose spans that may overlap; boosted trees judge each by its format
and by the words before it; and a threshold per kind, calibrated on examples
the trees have not seen, decides which are taken.

The trees learn from examples made up here from templates, personal data as
well as the dates, versions, prices and order numbers that look like it.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.boosting import Trees, fit_trees
from fleetlens.llm.storage import documents

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "account", "number")
EXAMPLES = 3000
MIN_PRECISION = 0.98

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_KEYWORD = r"(?i:key|secret|token|password|passwd|pwd)[ ]?[:=]"
_PROPOSALS = {
    "secret": re.compile(
        _KEYWORD + r"""[ ]?["']?([^\s"',;]{5,}[^\s"',;.])|(?<![\w-])([\w-]{16,}+)"""
    ),
    "account": re.compile(r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"),
    "number": re.compile(r"(?<![\w.+-])(\(?[0-9][0-9 ().-]{5,18}[0-9])(?![\w-])"),
}
_CONTEXT = [
    re.compile(p, re.I)
    for p in (
        r"phone|tel|call|mobile|fax|contact",
        r"key|secret|token|passw|pwd|credential",
        r"passw|pwd",
        r"iban|account|bank|transfer",
        r"\bssn\b|social|passport|\bid\b|licen[cs]e no|insurance",
        r"order|invoice|ticket|item|page|isbn|version|part no|total|price",
        r"commit|hash|sha|digest|build|file",
        r"date|\bon\b|since|until|born|year",
    )
]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each base kind: leftmost matches that do not overlap; a match
    that fails its check is dropped as a whole."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS}
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found["email"].append((start, domain.end()))
            after = domain.end()
        at = text.find("@", max(at + 1, after))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found["card"].append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found["phone"].append(m.span())
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be other personal data; they may overlap.  Without a
    keyword before it, a span must hold a digit."""
    return [
        (kind, *m.span(m.lastindex)) for kind, pattern in _PROPOSALS.items() for m in pattern.finditer(text)
        if (kind == "secret" and m.lastindex == 1) or any(c.isdigit() for c in m[m.lastindex])
    ]


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = sum(c.isdigit() for c in span)
    groups = re.findall("[0-9]+", span) or [""]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [
        *(float(kind == k) for k in ADDED_KINDS),
        len(span),
        digits,
        digits / len(span),
        sum(c.isupper() for c in span) / len(span),
        changes / len(span),
        len(set(span)) / len(span),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        *(span.count(c) for c in " -.()"),
        sum(not c.isalnum() for c in span),
        sum(a.islower() and b.isupper() for a, b in zip(span, span[1:])),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        *(float(bool(p.search(before))) for p in _CONTEXT),
    ]


def _examples(n: int) -> list[tuple[str, str, str, int]]:
    """Made-up (context, value, following text, personal or not)."""
    draw = random.Random(11)
    digits = lambda k: "".join(draw.choices("0123456789", k=k))
    mixed = lambda k, of="abcdef0123456789": "".join(draw.choices(of, k=k))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabet = letters + letters.lower() + "0123456789"
    word = lambda: draw.choice("correct horse battery staple river window orange silent summer market yellow garden simple".split())
    phrase = lambda: draw.choice("-_.!").join(word() for _ in range(draw.randint(2, 5)))
    personal = [
        lambda: (draw.choice(["call ", "phone: ", "tel. ", "mobile ", "", "or "]), f"({digits(3)}) {digits(3)}-{digits(4)}"),
        lambda: (draw.choice(["call ", "contact ", "fax "]), f"0{digits(2)} {digits(4)} {digits(4)}"),
        lambda: (draw.choice(["ssn ", "social security ", "insurance id "]), f"{digits(3)}-{digits(2)}-{digits(4)}"),
        lambda: (draw.choice(["iban ", "account ", "bank transfer to "]), f"{mixed(2, letters)}{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(2)}"),
        lambda: (draw.choice(["api_key = \"", "token: ", "secret=", "key="]), mixed(draw.randint(20, 40))),
        lambda: (draw.choice(["password=", "pwd: ", "password = "]), mixed(draw.randint(8, 20), alphabet) + digits(1)),
        lambda: (draw.choice(["", "the ", "key "]), "AKIA" + mixed(16, letters + "0123456789")),
        lambda: (draw.choice(["token: ", "secret=", "api_key = \"", "", "the "]), mixed(draw.randint(200, 2000), alphabet + "-_")),
        lambda: (draw.choice(["password: ", "password=", "pwd=", "passwd: ", "secret: "]), phrase()),
        lambda: (draw.choice(["password: ", "password=", "pwd: "]), draw.choice([word() + word(), mixed(draw.randint(8, 20), alphabet[:52])])),
        lambda: (draw.choice(["api_key = \"", "token: ", "secret=", "key="]), mixed(draw.randint(16, 40), draw.choice([alphabet[:52], letters, letters.lower()]))),
    ]
    harmless = [
        lambda: (draw.choice(["on ", "since ", "date "]), f"20{digits(2)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}"),
        lambda: (draw.choice(["order ", "invoice ", "ticket ", "item "]), digits(draw.randint(7, 12))),
        lambda: (draw.choice(["isbn ", "page "]), f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}"),
        lambda: (draw.choice(["version ", "build "]), f"{digits(2)}.{digits(2)}.{digits(4)}"),
        lambda: (draw.choice(["total ", "price ", "in the year "]), f"{digits(4)} {digits(3)}.{digits(2)}"),
        lambda: (draw.choice(["commit ", "sha ", "file "]), mixed(draw.choice([40, 40, 64, 128]))),
        lambda: (draw.choice(["", "the ", "see file "]), f"chapter-{digits(2)}-section-{digits(2)}"),
        lambda: (draw.choice(["", "the ", "and "]), f"{digits(4)} {digits(4)}"),
        lambda: (draw.choice(["the key: ", "key: ", "token: ", "secret: "]), draw.choice("practice patience understanding everything consistency listen always".split())),
        lambda: (draw.choice(["key=", "key = ", "token="]), draw.choice("lambda itemgetter str.lower column_name default_value sorted_items".split())),
    ]
    made = []
    for i in range(n):
        context, value = draw.choice(personal if i % 2 else harmless)()
        made.append(("of the and " * draw.randint(0, 3) + context, value, draw.choice([" and", ".", ", the", ""]), i % 2))
    return made


@lru_cache(maxsize=4)
def trained(spark: SparkSession, examples: int = EXAMPLES, precision: float = MIN_PRECISION) -> tuple[Trees, dict]:
    """The trees and, per kind, the lowest probability at which held-out
    proposals reach ``precision``."""
    rows = []
    for context, value, rest, label in _examples(examples):
        text, start = context + value + rest, len(context)
        for kind, a, b in proposals(text):
            rows.append((_features(text, kind, a, b), int(label and (a, b) == (start, start + len(value))), kind))
    x, y = np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows])
    held = np.arange(len(rows)) % 4 == 0
    trees = fit_trees(spark, x[~held], y[~held])
    scores, limits = trees.probability(x[held]), {}
    kinds = np.array([r[2] for r in rows])[held]
    for kind in ADDED_KINDS:
        order = np.argsort(-scores[kinds == kind])
        p, hit = scores[kinds == kind][order], y[held][kinds == kind][order]
        good = np.flatnonzero(np.cumsum(hit) >= precision * np.arange(1, len(hit) + 1))
        limits[kind] = max(0.5, float(p[good[-1]])) if len(good) else 1.1
    return trees, limits


class _Taken:
    """Spans in the order of the text that do not overlap."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(b, self.ends[-1])
            else:
                self.starts.append(a)
                self.ends.append(b)

    def overlaps(self, a: int, b: int) -> bool:
        before = bisect_left(self.starts, b)
        return before > 0 and a < self.ends[before - 1]

    def add(self, a: int, b: int) -> None:
        """Take a span that overlaps none."""
        at = bisect_left(self.starts, a)
        self.starts.insert(at, a)
        self.ends.insert(at, b)


def scanner(spark: SparkSession, redact: bool = True) -> Callable[[Column], Column]:
    """A column function: text to ``base`` and ``added`` spans, each written
    ``kind:start:end`` in code points (end exclusive), and the ``redacted``
    text with every span replaced by its kind in brackets.  Null is empty."""
    trees, limits = trained(spark)
    may_hold = re.compile("[0-9@]|" + _KEYWORD)

    def scan(text: str | None) -> tuple[list[str], list[str], str | None]:
        text = text or ""
        if not may_hold.search(text):
            return [], [], text if redact else None
        base = base_spans(text)
        taken = _Taken([span for spans in base.values() for span in spans])
        proposed = [p for p in proposals(text) if not taken.overlaps(p[1], p[2])]
        added = []
        if proposed:
            scores = trees.probability(np.array([_features(text, *p) for p in proposed], dtype=float))
            for i in np.argsort(-scores, kind="stable"):
                kind, a, b = proposed[i]
                if scores[i] >= limits[kind] and not taken.overlaps(a, b):
                    taken.add(a, b)
                    added.append((kind, a, b))
        added.sort(key=lambda s: (ADDED_KINDS.index(s[0]), s[1]))
        found = [(kind, *span) for kind in BASE_KINDS for span in base[kind]]
        clean = None
        if redact:
            parts, after = [], 0
            for kind, a, b in sorted(found + added, key=lambda s: (s[1], -s[2])):
                if b > after:
                    parts += [text[after : max(a, after)], f"[{kind}]" if a >= after else ""]
                    after = b
            clean = "".join([*parts, text[after:]])
        return [f"{k}:{a}:{b}" for k, a, b in found], [f"{k}:{a}:{b}" for k, a, b in added], clean

    found = pa.struct({"base": pa.list_(pa.string()), "added": pa.list_(pa.string()), "redacted": pa.string()})

    @F.arrow_udf("base array<string>, added array<string>, redacted string")
    def scan_all(texts: pa.Array) -> pa.Array:
        # In small parts, so that few texts are Python strings at any time.
        parts = [texts.slice(i, 256) for i in range(0, len(texts), 256)]
        rows = ([dict(zip(("base", "added", "redacted"), scan(t.as_py()))) for t in part] for part in parts)
        return pa.concat_arrays([pa.array([], found), *(pa.array(r, found) for r in rows)])

    return scan_all


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; other columns are unchanged."""
    scan = scanner(docs.sparkSession)
    return docs.withColumn(text_col, scan(F.col(text_col))["redacted"])


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = documents(spark, root).select("doc_id", scanner(spark, redact=False)(F.col("text")).alias("found"))
    counts = [F.expr(f"size(filter(found.base, s -> s LIKE '{k}:%'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join("found.base", ","), 256).alias("base_sha256"),
        F.array_join(F.concat("found.base", "found.added"), ",").alias("spans"),
    )
