"""Find personal data in texts: by exact patterns, and by a tagger that learned from spans.

The patterns know the usual forms.  The tagger also learns from disguised copies of what they
match, such as "jane (at) mail (dot) com", and so finds forms that no pattern lists.
The tagger reads the whole text in overlapping windows.  Each character takes its label from
the window in whose middle part it lies, so a span may run over any number of windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sequence_tagger import OTHER, PAD, SequenceTagger
from tidewater.llm.text_arrays import bounded_sample, hash_sample, map_texts

KINDS = ("email", "ip", "card", "phone")
# A run that leads to no match is passed over whole: no later start in it could match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TELLING, _TELLING_BYTES = re.compile(r"[0-9@]"), re.compile(rb"[0-9@]")
#: characters in the middle part of a window, when decoding and when learning, and on either side of it
CORE, LEARNED, MARGIN = 256, 64, 24

#: how people write the signs of an address, a number's groups and a phone number's "+" to escape simple patterns
_SPELLED = ((" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "(dot)"), (" AT ", " DOT "), (" @ ", " . "))
_DEFANGED, _GROUPED, _DIALLED = ("[.]", "(.)", " . ", "[dot]"), (".", "/", "_", " . "), ("00", "(00)", "tel. ")
#: a number that goes on for longer than this beside a span is none of the kinds
_EDGE = 64
_SIGN = re.compile(r"(?i)[@()\[\]]|\b(at|dot)\b")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers that pass their checks, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _TELLING.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def disguise(found: str, kind: int, form: int) -> str:
    """Personal data in a form that the patterns don't match; ``form`` chooses which."""
    if kind == 0:
        at, dot = _SPELLED[form % len(_SPELLED)]
        return found.replace("@", at).replace(".", dot)
    if kind == 1:
        return found.replace(".", _DEFANGED[form % len(_DEFANGED)])
    if kind == 2:
        digits = _NOT_DIGIT.sub("", found)
        return _GROUPED[form % len(_GROUPED)].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return _DIALLED[form % len(_DIALLED)] + found[1:]


def disguised(text: str, base: list[Span]) -> tuple[str, list[Span]]:
    """The text with its pattern spans disguised, and where they are then."""
    parts, spans, done, size = [], [], 0, 0
    for start, kind, end in base:
        if start < done:
            continue
        new = disguise(text[start:end], kind, crc32(text[start:end].encode()))
        parts += [text[done:start], new]
        size += start - done + len(new)
        spans.append((size - len(new), kind, size))
        done = end
    return "".join([*parts, text[done:]]), spans


def _plausible(found: str, kind: int) -> bool:
    """Whether a span that the tagger labels has what its kind needs: numbers, or signs between several words."""
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == 0:
        return " " not in found.strip() or _SIGN.search(found) is not None
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    if kind == 2:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _whole(text: str, low: int, high: int) -> tuple[int, int] | None:
    """Widen a span to whole numbers; None if it is a piece of a longer one."""
    first, last = max(0, low - _EDGE), min(len(text), high + _EDGE)
    while low > first and text[low - 1].isdigit() and text[low].isdigit():
        low -= 1
    while high < last and text[high].isdigit() and text[high - 1].isdigit():
        high += 1
    longer = re.search(r"[0-9][\x20.-]?$", text[max(0, low - 2):low]) and text[low].isdigit() \
        or re.match(r"[\x20.-]?[0-9]", text[high:high + 2]) and text[high - 1].isdigit()
    return None if longer else (low, high)


def text_windows(text: str, core: int = CORE) -> np.ndarray:
    """The characters of a text's windows, one window a row; their middle parts follow one another."""
    padded = np.full(-(-max(1, len(text)) // core) * core + 2 * MARGIN, PAD, dtype=np.uint8)
    padded[MARGIN:MARGIN + len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), OTHER)
    return np.lib.stride_tricks.sliding_window_view(padded, core + 2 * MARGIN)[::core]


def _add_spans(text: str, labels: np.ndarray, base: list[Span]) -> list[Span]:
    """Join the windows' labels to spans over the whole text; those that touch a base span add nothing."""
    label = labels[:, MARGIN:MARGIN + CORE].ravel()[:len(text)].astype(np.int64)
    place = np.flatnonzero(label)
    label = label[place]
    opens = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(label, prepend=0) != 0))
    added, at, reach = [], 0, 0
    for a, b in zip(opens, np.append(opens[1:], len(place)) - 1):
        low, high = int(place[a]), int(place[b]) + 1
        part = text[low:high]
        low, high = low + len(part) - len(part.lstrip()), high - len(part) + len(part.rstrip())
        if high - low < 7 or (whole := _whole(text, low, high)) is None:
            continue
        low, high = whole
        while at < len(base) and base[at][0] < high:
            reach = max(reach, base[at][2])
            at += 1
        kind = int(label[a]) - 1
        if reach <= low and _plausible(text[low:high], kind):
            added.append((low, kind, high))
            reach = high
    return added


def find_spans(texts: list[str], tagger: SequenceTagger) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and all spans, of every text; the windows of many texts are tagged together."""
    out: list[tuple[list[Span], list[Span]]] = []
    queue: list[tuple[int, np.ndarray]] = []

    def tag() -> None:
        if queue:
            labels = tagger.decode(np.concatenate([w for _, w in queue]))
            for i, windows in queue:
                own, labels = labels[:len(windows)], labels[len(windows):]
                out[i] = out[i][0], sorted(out[i][0] + _add_spans(texts[i], own, out[i][0]))
            queue.clear()

    waiting = 0
    for i, text in enumerate(texts):
        base = pattern_spans(text)
        out.append((base, base))
        if text:
            queue.append((i, text_windows(text)))
            waiting += len(queue[-1][1])
        if waiting > 5000:
            tag()
            waiting = 0
    tag()
    return out


def _windows_with_labels(text: str, spans: list[Span]) -> Iterator[tuple[bytes, bytes]]:
    windows = text_windows(text, LEARNED)
    labels = np.zeros(len(windows) * LEARNED + 2 * MARGIN, dtype=np.uint8)
    for start, kind, end in spans:
        labels[start + MARGIN:end + MARGIN] = kind + 1
    for i, window in enumerate(windows if text else ()):
        yield window.tobytes(), labels[i * LEARNED:i * LEARNED + len(window)].tobytes()


def _labelled_windows(text: str) -> Iterator[tuple[int, bytes, bytes]]:
    """Windows with the labels that the patterns give.

    Those with a digit or "@" are kind 1 and others kind 0; those of disguised data are kind 2.
    """
    base = pattern_spans(text)
    for chars, labels in _windows_with_labels(text, base):
        yield int(_TELLING_BYTES.search(chars) is not None), chars, labels
    if base:
        for chars, labels in _windows_with_labels(*disguised(text, base)):
            if any(labels):
                yield 2, chars, labels


def learn_tagger(docs: DataFrame, text_col: str = "text", max_rows: int = 30_000, max_windows: int = 4000) -> SequenceTagger:
    """Train the tagger on windows of a sample of ``max_rows`` rows, labelled by the patterns.

    Up to ``max_windows`` windows have a digit or "@", as many have neither, to learn what
    ordinary text is, and as many hold disguised data.  A window counts once, however many copies of a text there are.  A sample
    without any digit or "@" leaves the tagger untrained; it then labels nothing.
    """
    sample = bounded_sample(docs.select(F.col(f"`{text_col}`").cast("string")), max_rows)
    rows = hash_sample(sample, _labelled_windows, max_windows)
    tagger = SequenceTagger(len(KINDS) + 1)
    if not any(r.kind for r in rows):
        tagger.weights["bias"][0] = 1e3
        return tagger
    tagger.fit(*(np.frombuffer(b"".join(r[k] for r in rows), dtype=np.uint8).reshape(len(rows), -1).astype(np.int64)
                 for k in ("item", "label")))
    return tagger


def listed(spans: list[Span]) -> str:
    """Spans as "kind:start:end", comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, tagger: SequenceTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_email, n_ip, n_card, n_phone, patterns, spans) for every row of ``docs``.

    ``patterns`` lists the spans that the patterns match, which the counts are of; ``spans``
    has those and the ones that the tagger adds.  Both are ordered by start and then kind, in
    characters, end exclusive.  NULL counts as an empty text, which has no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def each(texts: pa.Array) -> dict[str, object]:
        found = find_spans([t or "" for t in texts.to_pylist()], shared.value)
        counts = {f"n_{name}": pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64())
                  for k, name in enumerate(KINDS)}
        return counts | {"patterns": [listed(base) for base, _ in found], "spans": [listed(all_) for _, all_ in found]}

    schema = ", ".join(f"n_{name} long" for name in KINDS) + ", patterns string, spans string"
    return map_texts(docs, id_col, text_col, schema, each)
