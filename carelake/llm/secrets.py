"""Finding leaked credentials in texts.

Every rule is a regular expression. From each one a Boolean query over
trigrams is derived that any match must satisfy; an inverted index of a
batch's texts answers the queries, and only the texts left are searched with
the expression itself. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


# Assigned values, access key ids and long hexadecimal strings; then tokens of
# well-known shape, private keys and logins inside addresses.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("login", r"://[^\s:/@]{1,200}:[^\s/@]{1,200}@"),
)

# Texts that one stretch of a pattern may stand for before it is cut in two.
MOST_TEXTS = 32

# Bytes of text indexed together.
INDEXED_AT_ONCE = 1_000_000

Query = list[list[frozenset[bytes]]]


def _texts(op, value) -> set[str] | None:
    """Everything an element of a pattern matches, in lower case; None if that is much or unknown."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.AT:
        return {""}
    if op is ops.IN:
        out = set()
        for kind, what in value:
            if kind is ops.LITERAL:
                out.add(chr(what).lower())
            elif kind is ops.RANGE and what[1] - what[0] < MOST_TEXTS:
                out |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return out if len(out) <= 4 else None
    if op is ops.SUBPATTERN:
        return _sequence(value[3])
    if op is ops.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[1] <= 1:
        own = _sequence(value[2])
        return own and own | {""} if value[0] == 0 else own
    return None


def _sequence(parsed) -> set[str] | None:
    out = {""}
    for op, value in parsed:
        own = _texts(op, value)
        if own is None or len(out) * len(own) > MOST_TEXTS:
            return None
        out = {a + b for a in out for b in own}
    return out


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` must hold, letters in lower case.

    All clauses must be met; a clause is met by any of its sets of trigrams.
    No clause: the pattern has no mandatory trigram.
    """
    clauses: Query = []

    def close(texts: set[str]) -> None:
        raw = sorted(text.encode() for text in texts)
        if all(len(text) >= 3 for text in raw):
            clauses.append([frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in raw])

    def walk(parsed) -> None:
        texts = {""}
        for op, value in parsed:
            own = _texts(op, value)
            if own is not None and len(texts) * len(own) <= MOST_TEXTS:
                texts = {a + b for a in texts for b in own}
                continue
            close(texts)
            texts = own or {""}
            if own is None and op is ops.SUBPATTERN:
                walk(value[3])
            elif own is None and op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                walk(value[2])
        close(texts)

    walk(_parser.parse(pattern, re.ASCII))
    return clauses


class Scanner:
    """Searches lists of texts by a set of rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({t for _, _, query in self.rules for clause in query for own in clause for t in own})
        self.column = {trigram: i for i, trigram in enumerate(wanted)}
        self.wanted = np.zeros(1 << 24, np.uint16)
        for trigram, i in self.column.items():
            self.wanted[int.from_bytes(trigram, "big")] = i + 1

    def index(self, texts: list[bytes]) -> np.ndarray:
        """The postings: which text (column) holds which of the wanted trigrams (row)."""
        postings = np.zeros((len(self.column), len(texts)), bool)
        held = np.frombuffer(b"\n\n\n".join(texts).lower() + b"\n\n\n", np.uint8).astype(np.uint32)
        found = self.wanted[held[:-2] << 16 | held[1:-1] << 8 | held[2:]]
        places = np.flatnonzero(found)
        ends = np.cumsum([len(text) + 3 for text in texts])
        postings[found[places] - 1, np.searchsorted(ends, places, "right")] = True
        return postings

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Texts that meet a query: postings intersected within sets and clauses, united between sets."""
        out = np.ones(postings.shape[1], bool)
        for clause in query:
            out &= np.any([postings[[self.column[t] for t in own]].all(0) for own in clause], axis=0)
        return np.flatnonzero(out)

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(start, number of the rule, end) of every match in each text, in order."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        start = size = 0
        raw: list[bytes] = []
        for end, text in enumerate(texts, 1):
            raw.append(text.encode())
            size += len(raw[-1])
            if size >= INDEXED_AT_ONCE or end == len(texts):
                postings = self.index(raw)
                for number, (rule, pattern, query) in enumerate(self.rules):
                    for i in self.candidates(query, postings).tolist():
                        spans[start + i] += [(m.start(), number, m.end()) for m in pattern.finditer(texts[start + i])
                                             if len(m[rule.group]) >= rule.least]
                start, size, raw = end, 0, []
        return [sorted(own) for own in spans]


def secret_spans(rules: tuple[Rule, ...] = RULES):
    """Column function giving all secrets of a text as an array of (kind, start, end).

    Positions count code points from 0, the end is exclusive; spans are in
    order of start, then of the rules. Matches of one rule never overlap,
    those of different rules may. NULL and empty texts have none.
    """
    made: list[Scanner] = []

    def find(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(rules))
        found = made[0].scan([text or "" for text in texts.to_pylist()])
        flat = [span for own in found for span in own]
        kinds = pa.array([rules[number].kind for _, number, _ in flat], pa.string())
        starts, ends = (pa.array([span[i] for span in flat], pa.int32()) for i in (0, 2))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                        pa.StructArray.from_arrays([kinds, starts, ends], ["kind", "start", "end"]))

    udf = F.arrow_udf(find, "array<struct<kind:string,start:int,end:int>>").asNondeterministic()

    def column(text: Column | str) -> Column:
        return udf(text)

    return column
