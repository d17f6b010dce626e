"""Credentials left in texts: known patterns, and strings that are formatted like them.

Patterns find keys and tokens that are named or have a well-known shape.  Their
values teach what credentials look like: for each kind an automaton is inferred
by merging the states of a prefix tree whose continuations don't differ beyond
chance.  Another one is inferred from the ordinary long strings of the texts.
A string that no pattern found counts as a secret when its format is far
likelier under one of the former than under the latter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.texts import documents, stored

#: Kinds of finds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "format")
#: What gives a credential away: a name before it, a prefix, or a long hexadecimal number.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_VALUE = 6

#: Strings whose format is judged; every match of ``ACCESS`` and ``HEX`` lies in one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

#: Different strings that each automaton is inferred from, at most.
SAMPLE = 3000
#: Chance of keeping two states apart that are alike.
RISK = 0.01
#: How many times likelier as a credential than as ordinary text a format must be.
LIKELIER = 1000.0

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_VALUE = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
_FOUND = "spans array<struct<kind:int,start:int,end:int>>, strings array<struct<kind:int,start:int,end:int,value:string>>"
_END = ""


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, str]]]:
    """The secrets that patterns find, and all strings to learn from or to judge.

    Spans are (kind, start, end) in code points.  A string carries the kind of
    the span it comes from, or the last kind if no span touches it.
    """
    spans, strings = [], []
    for m in ASSIGN.finditer(text):
        if m.end() - m.start(2) >= ASSIGN_VALUE:
            spans.append((0, m.start(), m.end()))
            strings.append((0, m.start(2), m.end(), m[2]))
    candidates = list(CANDIDATE.finditer(text))
    for c in candidates:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            for m in pattern.finditer(text, c.start(), c.end()):
                spans.append((kind, m.start(), m.end()))
                strings.append((kind, m.start(), m.end(), m[0]))
    spans.sort(key=lambda s: (s[1], s[0]))
    for c in candidates:
        if not any(start < c.end() and c.start() < end for _, start, end in spans):
            strings.append((len(KINDS) - 1, c.start(), c.end(), c[0]))
    return spans, strings


def symbols(value: str) -> list[str]:
    """The format of a string: digits, hexadecimal and other letters in either case, and each sign by itself."""
    return ["0" if c.isdigit() else "a" if c in "abcdefABCDEF" else "z" if c.isalpha() else c for c in value]


@dataclass
class State:
    """How often a state was passed, and how often and where to each symbol led on from it."""

    passed: int = 0
    counts: Counter = field(default_factory=Counter)
    next: dict[str, int] = field(default_factory=dict)


class Automaton:
    """A probabilistic automaton inferred from examples of a format."""

    def __init__(self, examples: Iterable[list[str]], risk: float = RISK) -> None:
        self.states = [State()]
        for example in examples:
            at = 0
            for symbol in example:
                self._pass(at, symbol)
                at = self.states[at].next[symbol]
            self.states[at].passed += 1
            self.states[at].counts[_END] += 1
        self._width = math.sqrt(0.5 * math.log(2 / risk))
        self._merge_alike()

    def _pass(self, at: int, symbol: str) -> None:
        state = self.states[at]
        state.passed += 1
        state.counts[symbol] += 1
        if symbol not in state.next:
            state.next[symbol] = len(self.states)
            self.states.append(State())

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them differ by no more than chance."""
        waiting = [(a, b)]
        while waiting:
            x, y = (self.states[i] for i in waiting.pop())
            if not x.passed or not y.passed:
                continue
            bound = self._width * (x.passed**-0.5 + y.passed**-0.5)
            if any(abs(x.counts[s] / x.passed - y.counts[s] / y.passed) > bound for s in x.counts.keys() | y.counts.keys()):
                return False
            waiting += [(x.next[s], y.next[s]) for s in x.next.keys() & y.next.keys()]
        return True

    def _absorb(self, into: int, other: int) -> None:
        """Add the subtree of ``other`` to the state ``into`` and those that follow it."""
        waiting = [(into, other)]
        while waiting:
            a, b = waiting.pop()
            x, y = self.states[a], self.states[b]
            x.passed += y.passed
            x.counts.update(y.counts)
            for symbol, following in y.next.items():
                if symbol in x.next:
                    waiting.append((x.next[symbol], following))
                else:
                    x.next[symbol] = following

    def _merge_alike(self) -> None:
        """Settle states from the root on: each either joins a settled one that is alike or is settled itself."""
        settled = [0]
        while True:
            own = set(settled)
            border = [(s, a, symbol) for a in settled for symbol, s in self.states[a].next.items() if s not in own]
            if not border:
                break
            state, before, symbol = max(border, key=lambda b: (self.states[b[0]].passed, -b[0]))
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.states[before].next[symbol] = match
                self._absorb(match, state)
        number = {s: i for i, s in enumerate(settled)}
        self.states = [self.states[s] for s in settled]
        for state in self.states:
            state.next = {symbol: number[s] for symbol, s in state.next.items()}

    def likelihood(self, format: list[str]) -> float:
        """Log-probability of a format; steps that no example took are possible but rare."""
        at, total = 0, 0.0
        for symbol in [*format, _END]:
            state = self.states[at]
            total += math.log((state.counts[symbol] + 0.01) / (state.passed + 1))
            at = state.next.get(symbol, at)
        return total


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            found = [pattern_spans(text or "") for text in part["text"].to_pylist()]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans, _ in found]
            strings = [[dict(zip(("kind", "start", "end", "value"), s)) for s in strings] for _, strings in found]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(spans, pa.list_(_SPAN)), pa.array(strings, pa.list_(_VALUE))], ["doc_id", "spans", "strings"])


def _judge(secret: list[Automaton], ordinary: Automaton, likelier: float):
    """Keep the strings that look like credentials."""
    margin = math.log(likelier)

    def is_secret(value: str) -> bool:
        format = symbols(value)
        return max(a.likelihood(format) for a in secret) - ordinary.likelihood(format) > margin

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                sorted([*spans, *({k: s[k] for k in ("kind", "start", "end")} for s in strings if is_secret(s["value"]))],
                       key=lambda s: (s["start"], s["kind"]))
                for spans, strings in zip(batch["spans"].to_pylist(), batch["strings"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, sample: int = SAMPLE, likelier: float = LIKELIER) -> DataFrame:
    """Where secrets stand in each text: doc_id and ``spans``, an array of (kind, start, end).

    ``kind`` is a place in ``KINDS``; start and end count code points, the end
    is exclusive.  Spans of patterns are always kept; those of the last kind
    were told by their format and touch no other.  Every row of ``docs`` gives
    one, whatever its id; null texts are empty and other columns are ignored.
    Automata learn from ``sample`` different strings of a kind at most, chosen
    by hash.  Without any labelled credential only the patterns decide.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, {_FOUND}"))
    strings = found.select(F.inline("strings")).select("kind", "value").distinct()
    automata = []
    for number in range(len(KINDS)):
        chosen = strings.where(F.col("kind") == number).orderBy(F.xxhash64("value"), "value").limit(sample).collect()
        automata.append(Automaton(symbols(r["value"]) for r in chosen) if chosen else None)
    secret = [a for a in automata[:-1] if a]
    if not secret or automata[-1] is None:
        return found.select("doc_id", "spans")
    others = F.filter("strings", lambda s: s["kind"] == len(KINDS) - 1)
    return found.select("doc_id", "spans", others.alias("strings")).mapInArrow(
        _judge(secret, automata[-1], likelier), f"doc_id {kind}, spans array<struct<kind:int,start:int,end:int>>")


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the stored documents: how many of each pattern, a digest of those, and all spans."""
    found = find_secrets(documents(spark, folder))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)]
    by_pattern = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
