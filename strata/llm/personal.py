"""Find personal data in texts: fixed rules, then a character tagger trained on what they find.

The tagger is a bidirectional LSTM with a CRF on top, written in numpy. It learns from a bounded
sample of rule spans and from common rewritings of them (numbers without their prefix, spelled-out
``at`` and ``dot``), so it also tags forms the rules miss. Windows cover every place that holds a
digit or an ``@``; overlapping windows are decoded one by one and each character takes the label of
the window in which it lies deepest.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What the tagger looks at; longer runs of digits are no personal data.
_MARK = re.compile(r"(?<![0-9])[0-9]{1,32}+(?![0-9])|@|[(\[]at[)\]]")
WINDOW, STRIDE = 64, 32

SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base array<struct<kind:string,start:long,end:long>>, spans array<struct<kind:string,start:long,end:long>>"


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each with all that may stand before its ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every rule match, by kind and then start."""
    found = [("email", start, end) for start, end in emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def windows(text: str, marks: re.Pattern = _MARK) -> list[int]:
    """Starts of the overlapping windows that hold a mark, ``STRIDE`` characters apart."""
    cells = {place // STRIDE for m in marks.finditer(text) for place in (m.start(), m.end() - 1)}
    return sorted({max(0, c - 1) * STRIDE for c in cells} | {c * STRIDE for c in cells})


def _rewritten(kind: str, value: str, rng: np.random.Generator) -> str:
    """The value as written, or in another common form of its kind."""
    pick = rng.integers(4)
    if kind == "email" and pick == 0:
        return value.replace("@", " (at) ")
    if kind == "phone" and pick < 2:
        return re.sub(r"^\+[0-9]+ ?", "", value) if pick else value.replace(") ", ")-")
    if kind == "card" and pick < 2:
        digits = re.sub("[^0-9]", "", value)
        return (" ", "-")[pick].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value


def learn_tagger(docs: DataFrame, text: str, max_examples: int = 250, seed: int = 7) -> Tagger | None:
    """A tagger from windows around rule spans and plain numbers, up to ``max_examples`` of each kind.

    The sample is taken over the whole table, by the hash of the window. Digit runs that no rule accepts
    but that have a card's length are left out: whether they are cards is what the rules can't tell. A
    table without any rule span gives no tagger.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, list] = {kind: [] for kind in ("", *KINDS)}
        for batch in batches:
            rows = []
            for t in batch[text].dropna():
                spans = rule_spans(t)
                free = [True] * len(t) if spans else ()
                for kind, s, e in spans:
                    rows.append((kind, t[max(0, s - 24) : s], t[s:e], t[e : e + 24]))
                    free[s:e] = [False] * (e - s)
                for m in re.finditer(r"(?<![^\s@])(?=[^\s@]{0,59}(?:[\s@]|$))[^\s@0-9]*[0-9][^\s@]*", t):
                    if all(free[m.start() : m.end()]) and sum(c.isdigit() for c in m[0]) not in range(7, 20):
                        rows.append(("", t[max(0, m.start() - 24) : m.start()], m[0], t[m.end() : m.end() + 24]))
            for row in rows:
                least[row[0]].append((xxhash.xxh3_64_intdigest("\0".join(row).encode("utf-8", "replace")) >> 1, *row))
            least = {kind: sorted(found)[:max_examples] for kind, found in least.items()}
        yield pd.DataFrame([row for found in least.values() for row in found], columns=["hash", "kind", "before", "value", "after"])

    found = docs.select(text).mapInPandas(examples, "hash long, kind string, before string, value string, after string")
    first = Window.partitionBy("kind").orderBy("hash", "before", "value", "after")
    rows = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= max_examples).orderBy("hash", "kind").collect()
    if not any(r.kind for r in rows):
        return None
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for r in rows:
        value = _rewritten(r.kind, r.value, rng)
        label = KINDS.index(r.kind) + 1 if r.kind else 0
        clean = [0] * len(r.before) if not _MARK.search(r.before) else None
        after = r.after if not _MARK.search(r.after) else r.after[: _MARK.search(r.after).start()]
        before = r.before if clean is not None else r.before[[m.end() for m in _MARK.finditer(r.before)][-1] :]
        texts.append((before + value + after)[:WINDOW])
        labels.append(([0] * len(before) + [label] * len(value) + [0] * len(after))[:WINDOW])
    return Tagger.train(texts, labels, n_labels=len(KINDS) + 1, seed=seed)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans of each text after reconciling the labels of its overlapping windows."""
    places = [(i, s) for i, t in enumerate(texts) for s in windows(t)]
    labels = tagger.decode([texts[i][s : s + WINDOW] for i, s in places])
    merged: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for (i, s), tags in zip(places, labels):
        for k, tag in enumerate(tags):
            depth = min(k, len(tags) - 1 - k) if s + len(tags) < len(texts[i]) else k
            depth = WINDOW if s == 0 and k < WINDOW // 2 else depth
            merged[i][s + k] = max(merged[i].get(s + k, (-1, 0)), (depth, int(tag)))
    found = []
    for at in merged:
        spans: list[list] = []
        for k in sorted(at):
            tag = at[k][1]
            if tag and spans and spans[-1][0] == tag and spans[-1][2] == k:
                spans[-1][2] = k + 1
            elif tag:
                spans.append([tag, k, k + 1])
        found.append([(KINDS[tag - 1], s, e) for tag, s, e in spans])
    return found


def confirmed(text: str, kind: str, start: int, end: int) -> tuple[int, int] | None:
    """A tagged span widened to whole numbers and words, or None where its kind can't look so."""
    while start > 0 and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    value = text[start:end]
    digits = re.sub("[^0-9]", "", value)
    good = {
        "email": re.search(r"\w\W{0,2}(@|at)\W{0,2}\w+\W", value) is not None,
        "ip": re.fullmatch(r"[0-9]{1,3}(\W{1,3}[0-9]{1,3}){3}", value) is not None and all(int(p) <= 255 for p in re.findall("[0-9]+", value)),
        "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": 9 <= len(digits) <= 15 and not re.search("[A-Za-z]", value) and len(digits) < len(value),
    }[kind]
    return (start, end) if good else None


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", max_examples: int = 250) -> DataFrame:
    """Personal-data spans of every text: ``id``, a count per rule kind, ``base`` and ``spans``.

    ``base`` holds the rules' spans, ``spans`` also those only the tagger finds and a check of their
    kind (digits, Luhn sum, parts of an address) confirms. Offsets count code points, the end is exclusive. A null text is read as
    empty and has no spans; repeated ids keep a row each; an empty table gives an empty result.
    """
    tagger = learn_tagger(docs, text, max_examples)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            marked = [i for i, t in enumerate(texts) if tagger and _MARK.search(t)]
            tagged: dict[int, list] = {}
            for at in range(0, len(marked), 64):
                part = marked[at : at + 64]
                tagged.update(zip(part, tagged_spans([texts[i] for i in part], tagger)))
            rows = []
            for i, (key, t) in enumerate(zip(batch["id"], texts)):
                base = rule_spans(t)
                extra = []
                for kind, s, e in tagged.get(i, ()):
                    span = confirmed(t, kind, s, e)
                    if span and not any(x < span[1] and span[0] < y for _, x, y in base + extra):
                        extra.append((kind, *span))
                kinds = Counter(kind for kind, _, _ in base)
                spans = sorted(base + extra, key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append((key, *(kinds[k] for k in KINDS), _structs(base), _structs(spans)))
            yield pd.DataFrame(rows, columns=["id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return read.mapInPandas(scan, f"id {read.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id)


def _structs(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]
