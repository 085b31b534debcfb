"""Personal data: strict patterns, plus further spans proposed by loose ones and judged by boosted trees.

What a strict pattern finds always counts.  Loose patterns propose more spans,
which may overlap: numbers without a plus sign, addresses spelled out, and so
on.  Gradient-boosted trees judge them by their format and the words around
them.  The trees learn from the text itself: strict finds, also rewritten in
other spellings, against look-alikes that fail a check.  Loose spans that no
check speaks for or against teach nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these never starts inside a run of digits, as it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_GROUP = re.compile(r"[0-9]+")

# Loose patterns by kind; each must begin and end outside a word.
_LOOSE = {
    "email": re.compile(r"(?<!\w)[\w.+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{2,63}){1,4}(?!\w)", re.I),
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I),
}
# Groups of digits, as phone and card numbers are written in any country.
_NUMBERS = re.compile(r"(?<![\w+])(?<![0-9]\.)(?<!\w-)\(?[0-9]+(?:[ .()/\u00a0\u202f-]{1,3}[0-9]+)*(?!\w)")
_LOOSE_AT = re.compile(r"@|\(at\)|\[at\]", re.I)

_HINTS = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "phone": re.compile(r"tel|phone|call|fax|mobile|contact|reach", re.I),
    "card": re.compile(r"card|visa|master|amex|pay|credit|debit", re.I),
    "ip": re.compile(r"\bip|host|server|address|client", re.I),
}
_DATE = re.compile(r"(?:19|20)[0-9]{2}([ ./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([ ./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}|(?:(?:19|20)[0-9]{2}[ /-]?){2}")
_TOP_DOMAIN = re.compile(r"[^\W\d_]{2,}$|xn--[\w-]+$", re.I)
_OTHER_NUMBER = re.compile(r"version|order|isbn|invoice|serial|token|id\b|page|build|ticket|release|no\.|#", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looking back from each @ keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns that pass their checks, by kind and place.  Ends are exclusive."""
    spans = [("email", *s) for s in _emails(text)]
    if _DIGIT.search(text):
        if "." in text:
            spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _number_spans(text: str) -> Iterator[Span]:
    """Phone and card numbers in any grouping.  Numbers in a row are also taken apart between their groups."""
    for m in _NUMBERS.finditer(text):
        groups = [(g.start(), g.end()) for g in _GROUP.finditer(text, m.start(), m.end())]
        whole = sum(b - a for a, b in groups)
        for i, (start, _) in enumerate(groups):
            start -= text[start - 1:start] == "(" and start > m.start()
            start = start if i else m.start()
            n = 0
            for j in range(i, len(groups)):
                n += groups[j][1] - groups[j][0]
                if n > 19:
                    break
                if whole > 15 or j - i + 1 == len(groups):
                    if 7 <= n <= 15:
                        yield "phone", start, groups[j][1]
                    if 13 <= n <= 19:
                        yield "card", start, groups[j][1]
            if whole <= 15:
                break


def loose_spans(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = []
    if _LOOSE_AT.search(text):
        found += [("email", *m.span()) for m in _LOOSE["email"].finditer(text)]
    if _DIGIT.search(text):
        found += _number_spans(text)
        found += [("ip", *m.span()) for m in _LOOSE["ip"].finditer(text)]
    return found


def span_features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 12]
    digits = _digits(body)
    groups = re.findall(r"[0-9]+", body)
    return [
        float(KINDS.index(kind)), len(body), len(digits), len(groups), max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0, float(kind == "card" and luhn(digits)), len(set(digits)),
        float(digits[:1] == "0"), body.count(" "), body.count("-"), body.count("."), body.count("("), float("@" in body),
        float(bool(_HINTS[kind].search(before))), float(bool(_OTHER_NUMBER.search(before))),
        float(before[-1:] in "=:#/\"'") if before else 0.0, float(after[:1] in "%/=\"'") if after else 0.0,
    ]


def fails_check(text: str, span: Span) -> bool:
    """Whether a loose span can't be what it looks like."""
    kind, start, end = span
    body = text[start:end]
    if kind == "card":
        return not luhn(_digits(body))
    if kind == "phone":
        return bool(_DATE.fullmatch(body)) or not 7 <= len(_digits(body)) <= 15
    return kind == "email" and not _TOP_DOMAIN.search(body)


def _is_other_number(text: str, span: Span) -> bool:
    """Whether the words before a span call it something else, such as an order number."""
    before = text[max(0, span[1] - 30):span[1]]
    return bool(_OTHER_NUMBER.search(before)) and not _HINTS[span[0]].search(before)


def _rewritten(text: str, span: Span) -> Iterator[tuple[str, Span, int]]:
    """The text around a strict find with the find in looser spellings (1), and as a look-alike (0)."""
    kind, start, end = span
    body = text[start:end]
    head, tail = text[max(0, start - 40):start], text[end:end + 20]
    others = []
    if kind == "email":
        others = [(head, body.replace("@", " (at) ").replace(".", " (dot) "), 1)]
    elif kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", body)
        digits = "0" + _digits(national)
        groupings = [national, digits, f"{digits[:3]} {digits[3:7]} {digits[7:]}".strip(), f"{digits[:3]} {digits[3:]}", " ".join(re.findall("..?", digits))]
        others = [x for g in groupings for x in ((head, g, 1), ("order no. ", g, 0))]
    elif kind == "card":
        others = [(head, body[:-1] + str((int(body[-1]) + 1) % 10), 0)]
    for before, other, label in others:
        near = before + other + tail
        if found := next((s for s in loose_spans(near) if s[0] == kind and s[1] >= len(before)), None):
            yield near, found, label


def training_examples(text: str, most: int = 50) -> list[tuple[list[float], int]]:
    """Features and labels of up to ``most`` strict finds, their other spellings, and up to ``most`` look-alikes in one text."""
    strict = strict_spans(text)
    good = [(span_features(text, s), 1) for s in strict[:most]]
    made = [(span_features(near, other), label) for s in strict[:most] for near, other, label in _rewritten(text, s)]
    taken = [(a, b) for _, a, b in strict]
    bad = [s for s in loose_spans(text) if (fails_check(text, s) or _is_other_number(text, s)) and not any(a < s[2] and s[1] < b for a, b in taken)]
    return good + made + [(span_features(text, s), 0) for s in bad[:most]]


def more_spans(text: str, strict: list[Span], trees: BoostedTrees) -> list[Span]:
    """Loose spans that the trees accept, best first, none overlapping another or a strict one."""
    taken = sorted((a, b) for _, a, b in strict)
    edges = np.array([x for s in taken for x in s] or [0])
    free = [s for s in loose_spans(text) if not _overlaps(s, strict, edges) and not fails_check(text, s)]
    if not free:
        return []
    scores = trees.probability(np.array([span_features(text, s) for s in free]))
    out: list[Span] = []
    last = -1
    for s, score in sorted(zip(free, scores), key=lambda x: (x[0][1], -round(x[1], 2), -x[0][2])):
        if score >= trees.threshold and s[1] >= last:
            out.append(s)
            last = s[2]
    return out


def _overlaps(span: Span, strict: list[Span], edges: np.ndarray) -> bool:
    if not strict:
        return False
    if len(strict) < 50:
        return any(a < span[2] and span[1] < b for _, a, b in strict)
    return bool(np.searchsorted(edges, span[1], "right") % 2 or np.searchsorted(edges, span[1], "right") != np.searchsorted(edges, span[2], "left"))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def learn_spans(docs: DataFrame, max_docs: int = 20_000, precision: float = 0.99) -> BoostedTrees | None:
    """Trees from about ``max_docs`` documents at most, picked by a hash of their id.

    The threshold is the lowest score at which ``precision`` of left-out
    examples is right.  Returns None if there is nothing to tell apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for text in batch.column(0) if text.as_py() for x in training_examples(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in rows], pa.list_(pa.float64())), pa.array([y for _, y in rows], pa.int32())], ["x", "y"])

    share = min(1.0, max_docs / max(docs.count(), 1))
    picked = docs.where(F.pmod(F.xxhash64(F.lit("spans"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = picked.select("text").mapInArrow(run, "x array<double>, y int").sort("x", "y").toArrow()
    y = np.asarray(rows.column("y"))
    if len(y) < 20 or y.min() == y.max():
        return None
    return fit_trees(np.array(rows.column("x").to_pylist()), y, precision)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict spans, and all spans as text.

    Spans are ``kind:start:end`` in code points, by kind (email, ip, card,
    phone) and start.  A NULL text is empty and has none; an empty table gives
    an empty result.
    """
    trees = learn_spans(docs.select("doc_id", "text"))
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                strict = strict_spans(text)
                counts.append([sum(s[0] == k for s in strict) for k in KINDS])
                digests.append(sha256(_joined(strict).encode()).hexdigest())
                spans.append(_joined(strict + (more_spans(text, strict, trees) if trees else [])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(4)), pa.array(digests, pa.string()), pa.array(spans, pa.string())], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: str) -> str:
    """``text`` with each span of ``spans`` replaced by its kind in angle brackets."""
    found = sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s))
    out, done = [], 0
    for start, end, kind in found:
        if end > done:
            out += [text[done:max(start, done)], f"<{kind}>"]
            done = end
    return "".join(out) + text[done:]
