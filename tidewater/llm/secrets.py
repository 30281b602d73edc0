"""Find credentials in texts: by known patterns, and by formats learned from what they match."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.secret_formats import Automaton
from tidewater.llm.text_arrays import hash_sample, map_texts

#: assignments to telling names, access-key ids, long hexadecimal strings
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: whatever may be assigned as a credential by its characters; the full stops that end it belong to the sentence
_RUN, LEAST = re.compile(r"[A-Za-z0-9+/_.=-]{12,}+"), 12
#: what may be one by itself where a name, or other text, is joined to it by "=" or "."
_PART = re.compile(r"[A-Za-z0-9+/_-]{12,}=*")

#: log-likelihood per character of a random string of candidate characters
RANDOM = -math.log(66)

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """The spans that the patterns match, each with the credential inside, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [((m.start(), 0, m.end()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [((m.start(), 1, m.end()), m[0]) for m in _ACCESS.finditer(text)]
    found += [((m.start(), 2, m.end()), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of every string that could be a credential."""
    for m in _RUN.finditer(text):
        if len(found := m[0].rstrip(".")) >= LEAST:
            yield m.start(), found


class _Covered:
    """Tells whether a stretch of text touches one of some sorted spans."""

    def __init__(self, base: list[Span]):
        self.starts, self.reach = [s[0] for s in base], list(accumulate((s[2] for s in base), max))

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


@dataclass
class SecretModel:
    """One automaton per kind of credential, and one for ordinary long strings."""

    formats: dict[int, Automaton]
    ordinary: Automaton
    margin: float = 1.0

    def kind(self, text: str) -> int | None:
        """The kind whose format explains the string clearly better than ordinary text and chance do."""
        usual = self.ordinary.log_likelihood(text)
        best, kind = max(((a.log_likelihood(text), k) for k, a in self.formats.items()), default=(usual, 0))
        return kind if best > max(usual + self.margin, RANDOM) else None

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Pattern spans, and all spans: candidates that touch a pattern span add nothing."""
        base = [s for s, _ in pattern_spans(text)]
        known = _Covered(base)

        def explained(start: int, found: str) -> list[Span]:
            if known.touches(start, start + len(found)) or (kind := self.kind(found)) is None:
                return []
            return [(start, kind, start + len(found))]

        added = []
        for start, found in candidates(text):
            added += explained(start, found) or [
                s for p in _PART.finditer(found) if p[0] != found for s in explained(start + p.start(), p[0])]
        return base, sorted(base + added)


def _examples(text: str) -> Iterator[tuple[int, bytes, bytes]]:
    """The credentials that the patterns label, and ordinary strings as one more kind."""
    base = pattern_spans(text)
    for span, secret in base:
        yield span[1], secret.encode(), b""
    known = _Covered([span for span, _ in base])
    for start, found in candidates(text):
        if not known.touches(start, start + len(found)):
            yield len(KINDS), found.encode(), b""


def learn_formats(docs: DataFrame, text_col: str = "text", max_examples: int = 300) -> SecretModel:
    """Infer the formats from the credentials that the patterns label in all rows.

    Each kind, and ordinary strings, have ``max_examples`` examples at most.  A kind without
    examples adds no spans.
    """
    examples: dict[int, list[str]] = {}
    for row in hash_sample(docs.select(F.col(f"`{text_col}`").cast("string")), _examples, max_examples):
        examples.setdefault(row.kind, []).append(row.item.decode())
    return SecretModel({k: Automaton(examples[k]) for k in range(len(KINDS)) if k in examples},
                       Automaton(examples.get(len(KINDS), [])))


def listed(spans: list[Span]) -> str:
    """Spans as "kind:start:end", comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_assign, n_access, n_hex, patterns, spans) for every row of ``docs``.

    ``patterns`` lists the spans that the patterns match, which the counts are of; ``spans``
    has those and the ones that the learned formats add.  Both are ordered by start and then
    kind, in characters, end exclusive.  NULL counts as an empty text, which has no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(texts: pa.Array) -> dict[str, object]:
        found = [shared.value.spans(t.as_py() or "") for t in texts]
        counts = {f"n_{name}": pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64())
                  for k, name in enumerate(KINDS)}
        return counts | {"patterns": [listed(base) for base, _ in found], "spans": [listed(all_) for _, all_ in found]}

    return map_texts(docs, id_col, text_col, "n_assign long, n_access long, n_hex long, patterns string, spans string", each)
