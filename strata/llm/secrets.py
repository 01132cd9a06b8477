"""Find credentials in texts: fixed rules, then automata learned from the credentials they find.

Rules catch a value behind a telling name (``token = ...``), access-key ids and long hexadecimal
runs. From a bounded sample of those credentials, each kind gets a probabilistic automaton: a
prefix tree whose statistically compatible states are merged (ALERGIA). Tokens that mix letters and
digits but match no rule, such as product names, get one too. Every such token of every text is then
scored by its likelihood: one as typical as a kind's credentials, and less likely an ordinary token,
is reported too, so a credential without a telling name is found by its format.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
# A run shorter than the bound fails as a whole, so the bound can stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# The rules' least lengths of a credential.
LEAST_CHARS = {"assign": 8, "access": 16, "hex": 32}
ORDINARY = "ordinary"
# An example's format shows in its first characters; a longer one would only make the prefix tree larger.
MAX_LEARNED_CHARS = 200
# Tokens with a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8,}")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")

SCHEMA = "n_assign long, n_access long, n_hex long, base array<struct<kind:string,start:long,end:long>>, spans array<struct<kind:string,start:long,end:long>>"


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, credential)`` of every rule match, by start and then kind."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _symbol(c: str) -> str:
    if c.isdigit():
        return "0"
    if c.isalpha():
        near, far = ("f", "z") if c.islower() else ("F", "Z")
        return near if c in "abcdefABCDEF" else far
    return c


@dataclass
class FormatAutomaton:
    """States with symbol log-probabilities, and the scores that typical training strings reach."""

    steps: list[dict[str, tuple[int, float]]]
    stops: list[float]
    centre: float = 0.0
    width: float = math.inf
    unseen: float = math.log(1e-3)

    def score(self, value: str) -> float:
        """Mean log-likelihood per symbol; an unseen step costs ``unseen`` and stays in its state."""
        state, total = 0, 0.0
        for c in value:
            state, p = self.steps[state].get(_symbol(c), (state, self.unseen))
            total += p
        return (total + self.stops[state]) / (len(value) + 1)

    def margin(self, value: str) -> float:
        """How far inside the typical scores ``value`` lies; negative outside them."""
        return self.width - abs(self.score(value) - self.centre)

    def accepts(self, value: str) -> bool:
        return self.margin(value) >= 0


def learn_automaton(values: Iterable[str], alpha: float = 0.05, evidence: int = 20, strictness: float = 0.01) -> FormatAutomaton:
    """Merge the prefix tree of ``values`` into an automaton.

    Two states merge when stopping and every next symbol have compatible frequencies under the
    Hoeffding bound at ``alpha``, here and below. States seen fewer than ``evidence`` times carry
    too little evidence to tell them apart. ``strictness`` is the share of training strings that
    may lie outside the accepted scores.
    """
    values = sorted(values)
    seen, ends, kids = [0], [0], [{}]
    for value in values:
        node = 0
        seen[0] += 1
        for c in map(_symbol, value):
            if c not in kids[node]:
                kids[node][c] = len(seen)
                seen.append(0)
                ends.append(0)
                kids.append({})
            node = kids[node][c]
            seen[node] += 1
        ends[node] += 1

    width = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if a == b or min(seen[a], seen[b]) < evidence:
                continue
            bound = width * (seen[a] ** -0.5 + seen[b] ** -0.5)
            if abs(ends[a] / seen[a] - ends[b] / seen[b]) > bound:
                return False
            for c in kids[a].keys() | kids[b].keys():
                x, y = kids[a].get(c), kids[b].get(c)
                if abs((seen[x] if x else 0) / seen[a] - (seen[y] if y else 0) / seen[b]) > bound:
                    return False
                if x and y:
                    todo.append((x, y))
        return True

    def fold(into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            seen[a] += seen[b]
            ends[a] += ends[b]
            for c, child in kids[b].items():
                if c in kids[a]:
                    todo.append((kids[a][c], child))
                else:
                    kids[a][c] = child

    kept = [0]
    while True:
        border = [(seen[q], r, c, q) for r in kept for c, q in kids[r].items() if q not in kept]
        if not border:
            break
        _, parent, c, q = max(border)
        home = next((r for r in kept if alike(r, q)), None)
        if home is None:
            kept.append(q)
        else:
            kids[parent][c] = home
            fold(home, q)

    place = {node: i for i, node in enumerate(kept)}
    return _weighted([{c: place[q] for c, q in kids[r].items()} for r in kept], values, strictness)


def _weighted(moves: list[dict[str, int]], values: list[str], strictness: float) -> FormatAutomaton:
    """Probabilities of the merged states, from the paths the training strings take through them."""
    steps, stops = [Counter() for _ in moves], [0] * len(moves)
    for value in values:
        state = 0
        for c in map(_symbol, value):
            steps[state][c] += 1
            state = moves[state][c]
        stops[state] += 1
    totals = [max(1, stop + sum(step.values())) for step, stop in zip(steps, stops)]
    learned = FormatAutomaton(
        [{c: (moves[i][c], math.log(n / totals[i])) for c, n in step.items()} for i, step in enumerate(steps)],
        [math.log(max(stop, 1e-3) / total) for stop, total in zip(stops, totals)],
    )
    scores = list(map(learned.score, values))
    learned.centre = sum(scores) / len(scores)
    off = sorted((abs(score - learned.centre) for score in scores), reverse=True)
    # What chance alone moves a string's mean by, from single symbols; few examples leave the centre unsure, too.
    symbols = [(math.log(n / totals[i]), n) for i, step in enumerate(steps) for n in step.values()]
    length = sum(n for _, n in symbols)
    mean = sum(p * n for p, n in symbols) / length
    spread = math.sqrt(sum(n * (p - mean) ** 2 for p, n in symbols) / length / (length / len(values)))
    learned.width = max(off[int(strictness * len(off))], 3 * spread * (1 + len(values) ** -0.5))
    return learned


def _candidates(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Tokens of letters and digits outside the ``base`` spans, which are in order of their starts."""
    if not _DIGIT.search(text):
        return
    at, reached = 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(base) and base[at][1] < m.end():
            reached = max(reached, base[at][2])
            at += 1
        if reached <= m.start() and _LETTER.search(m[0]):
            yield m[0], m.start(), m.end()


def learn_formats(docs: DataFrame, text: str, max_examples: int = 600) -> dict[str, FormatAutomaton]:
    """An automaton per kind of credential found, and one of ordinary tokens, from ``max_examples`` distinct strings each.

    The sample is those with the least hashes over the whole table, so it depends neither on the
    order of rows nor on how often a string is repeated, and each task hands on no more than that.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, dict[int, str]] = {kind: {} for kind in (*KINDS, ORDINARY)}
        for batch in batches:
            for t in batch[text].dropna():
                found = rule_spans(t)
                for kind, _, _, value in found:
                    least[kind][_place(value)] = value
                for value, _, _ in _candidates(t, [span[:3] for span in found]):
                    least[ORDINARY][_place(value)] = value
                for kind, values in least.items():
                    if len(values) > 4 * max_examples:
                        least[kind] = dict(sorted(values.items())[:max_examples])
        rows = [(kind, place, value) for kind, values in least.items() for place, value in sorted(values.items())[:max_examples]]
        yield pd.DataFrame(rows, columns=["kind", "place", "value"])

    found = docs.select(text).mapInPandas(examples, "kind string, place long, value string").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))
    labelled: dict[str, list[str]] = {}
    for row in found.withColumn("rank", rank).where(F.col("rank") <= max_examples).collect():
        labelled.setdefault(row.kind, []).append(row.value[:MAX_LEARNED_CHARS])
    return {kind: learn_automaton(values) for kind, values in labelled.items()}


def _place(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value) >> 1


def all_spans(text: str, base: list[tuple[str, int, int]], formats: dict[str, FormatAutomaton]) -> list[tuple[str, int, int]]:
    """``base`` plus the tokens outside it that an automaton accepts, under its kind."""
    kinds = [kind for kind in KINDS if kind in formats]
    if not kinds:
        return base
    found = list(base)
    for value, start, end in _candidates(text, base):
        fitting = [(formats[kind].margin(value), kind) for kind in kinds if len(value) >= LEAST_CHARS[kind]]
        margin, kind = max(fitting, default=(-1.0, ""))
        if margin >= 0 and (ORDINARY not in formats or formats[kind].score(value) > formats[ORDINARY].score(value)):
            found.append((kind, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", max_examples: int = 600) -> DataFrame:
    """Credential spans of every text: ``id``, a count per rule kind, ``base`` and ``spans``.

    ``base`` holds the rules' spans, ``spans`` also those found by format; offsets count code
    points, the end is exclusive. A null text is read as empty and has no spans; repeated ids keep
    a row each. An empty table gives an empty result.
    """
    formats = learn_formats(docs, text, max_examples)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, t in zip(batch["id"], batch["text"]):
                t = t or ""
                base = [span[:3] for span in rule_spans(t)]
                kinds = Counter(kind for kind, _, _ in base)
                rows.append((key, *(kinds[k] for k in KINDS), _structs(base), _structs(all_spans(t, base, formats))))
            yield pd.DataFrame(rows, columns=["id", "n_assign", "n_access", "n_hex", "base", "spans"])

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return read.mapInPandas(scan, f"id {read.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id)


def _structs(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]
