"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns find the usual spellings, and their matches always stand. A character tagger (a
bidirectional LSTM with CRF transitions) is trained on the corpus's own matches, some respelt with
other separators or in words (``jane at example dot org``), and adds spans that the patterns miss. It
reads overlapping windows wherever a text has a digit, an at sign or a domain after the word "at",
without which there is none of these kinds. The windows' scores are
merged and decoded as one sequence, so overlapping windows cannot disagree. What it adds must hold
a plausible value of its kind and not overlap a match.

Training takes a bounded number of stretches of text, chosen by a hash and read up to 256 characters
each; detection covers whole texts in one pass without a shuffle.

Defined results: a null or empty text has no spans; repeated rows are searched each; positions count
code points, ends are exclusive. A corpus without any match has no tagger, only patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import span_tagger as tagger
from logweave.llm.text import bound_batches, map_batches, read_documents

KINDS = ("email", "ip", "card", "phone")
FIT_TEXTS = 3_000
RESPELLINGS = 3
CONTEXT = 24
STRIDE = tagger.WINDOW // 2

#: An at sign and a dot between the parts of a domain, as such or in words.
_AT = r"(?:\s*@\s*|\s*[\[(]\s*at\s*[\])]\s*|\s+at\s+)"
_DOT = r"(?:\.|\s*[\[(]\s*dot\s*[\])]\s*|\s+dot\s+)"
_NAMES = rf"[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+"

_TRIGGER = re.compile(rf"[0-9@]|(?<![A-Za-z])at\s*[\])]?\s*{_NAMES}", re.IGNORECASE)
_NEEDED = "[0-9@]|(?i:[^a-z]at[^a-z])"
_SPELT = re.compile(rf"[A-Za-z0-9._%+-]+{_AT}{_NAMES}", re.IGNORECASE)
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_value(kind: int, text: str) -> bool:
    """Whether a text holds numbers that the kind allows."""
    digits = _digits(text)
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] != "phone" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign: the longest local part that no earlier address has taken."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = max(at + 1, done)


def pattern_spans(text: str) -> list[Span]:
    """The matches of the patterns, by kind and start."""
    if not re.search("[0-9@]", text):
        return []
    spans = [Span(0, a, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [Span(kind, *m.span()) for m in pattern.finditer(text) if is_value(kind, m[0])]
    return spans


def _stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that lie near a digit or an at sign."""
    parts: list[list[int]] = []
    for match in _TRIGGER.finditer(text):
        start, end = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if parts and start <= parts[-1][1]:
            parts[-1][1] = end
        else:
            parts.append([start, end])
    return [(a, b) for a, b in parts]


def respell(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with the separators of its spans exchanged, and the spans where they are then."""
    swaps = {0: ("@", (" @ ", "@ ", " @", " at ", " at ", " [at] ", " (at) ")), 1: (".", (" . ", ". ", "-")), 2: ("", (".", "/", " - ")), 3: ("-", ("/", " - ", "."))}
    out, moved, done = [], [], 0
    for span in sorted(spans, key=lambda s: s.start):
        if span.start < done:
            continue
        value, (old, new) = text[span.start : span.end], swaps[span.kind]
        pick = str(rng.choice(new))
        if pick == " at " or ("at" in pick and rng.random() < 0.3):
            name, host = value.split("@")
            value = "@".join([name, host.replace(".", " dot ")])
        value = value.replace(old, pick) if old else pick.join(re.findall(".{1,4}", _digits(value)))
        out += [text[done : span.start], value]
        start = sum(map(len, out)) - len(value)
        moved.append(Span(span.kind, start, start + len(value)))
        done = span.end
    return "".join([*out, text[done:]]), moved


def _examples(text: str, spans: list[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of a labelled text around its digits and at signs, with their tags."""
    tags = np.zeros(len(text), np.int8)
    for span in spans:
        tags[span.start : span.end] = 2 + 2 * span.kind
        tags[span.start] = 1 + 2 * span.kind
    seen = tagger.classes(text)
    for start, end in _stretches(text):
        for at in range(start, max(start + 1, end - STRIDE), STRIDE):
            room = (0, max(0, tagger.WINDOW - len(text) + at))
            yield np.pad(seen[at : at + tagger.WINDOW], room), np.pad(tags[at : at + tagger.WINDOW], room)


def train_tagger(docs: DataFrame, fit_texts: int = FIT_TEXTS) -> dict[str, np.ndarray] | None:
    """A tagger trained on the pattern matches of at most ``fit_texts`` different stretches of text."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:b] for t in batch.column(0).to_pylist() for a, b in _stretches(t)]
            yield pa.RecordBatch.from_pydict({"part": pa.array([p[: 4 * tagger.WINDOW] for p in found], pa.string())})

    parts = map_batches(docs.select("text").where(F.col("text").rlike(_NEEDED)), label, "part string")
    some = parts.distinct().orderBy(F.xxhash64("part"), "part").limit(fit_texts).collect()
    rng = np.random.default_rng(0)
    windows = []
    for row in some:
        spans = pattern_spans(row.part)
        windows += _examples(row.part, spans)
        for _ in range(RESPELLINGS if spans else 0):
            windows += _examples(*respell(row.part, spans, rng))
    if not any(tags.any() for _, tags in windows):
        return None
    x, tags = (np.stack(part) for part in zip(*windows))
    return tagger.train(x, tags.astype(np.int64), len(KINDS))


def tagged_spans(model: dict, texts: list[str]) -> list[list[Span]]:
    """The spans that the tagger sees in each text."""
    parts = [(n, a, b) for n, text in enumerate(texts) for a, b in _stretches(text)]
    if not parts:
        return [[] for _ in texts]
    windows, places = [], []
    for p, (n, a, b) in enumerate(parts):
        seen = tagger.classes(texts[n][a:b])
        for at in range(0, max(1, b - a - STRIDE), STRIDE):
            part = seen[at : at + tagger.WINDOW]
            windows.append(np.pad(part, (0, tagger.WINDOW - len(part))))
            places.append((p, at, len(part)))
    scores = tagger.score_windows(model, np.stack(windows))
    merged = [np.zeros((b - a, scores.shape[2])) for _, a, b in parts]
    weight = [np.zeros((b - a, 1)) for _, a, b in parts]
    centre = np.minimum(np.arange(1, tagger.WINDOW + 1), np.arange(tagger.WINDOW, 0, -1))[:, None]
    for (p, at, size), score in zip(places, scores):
        merged[p][at : at + size] += score[:size] * centre[:size]
        weight[p][at : at + size] += centre[:size]
    spans: list[list[Span]] = [[] for _ in texts]
    for (n, a, _), score, total in zip(parts, merged, weight):
        tags = tagger.decode(model, score / total)
        for start in np.flatnonzero(tags % 2 == 1).tolist():
            end = start + 1
            while end < len(tags) and tags[end] == tags[start] + 1:
                end += 1
            spans[n].append(Span(int(tags[start]) // 2, a + start, a + end))
    return spans


def _whole_address(text: str, span: Span) -> Span:
    """The address that a span covers a part of, or the span itself if there is none."""
    start = max(0, span.start - CONTEXT)
    for match in _SPELT.finditer(text, start, min(len(text), span.end + CONTEXT)):
        if match.start() < span.end and span.start < match.end():
            return Span(span.kind, *match.span())
    return span


def _added(text: str, fixed: list[Span], seen: list[Span]) -> list[Span]:
    """Of the spans seen by the tagger, those that hold a value and overlap no match."""
    added = []
    for span in seen:
        if span.kind == 0:
            span = _whole_address(text, span)
        value = text[span.start : span.end]
        whole = _SPELT.fullmatch(value) if span.kind == 0 else re.fullmatch(r"\+?[0-9][\x20().0-9/-]*[0-9]", value)
        if whole and is_value(span.kind, value) and all(span.end <= s.start or s.end <= span.start for s in fixed):
            added.append(span)
    return added


def find_spans(texts: Iterable[str | None], model: dict | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text: the matches of the patterns, and all spans, both by kind and start."""
    whole = [t or "" for t in texts]
    fixed = [pattern_spans(t) for t in whole]
    seen = tagged_spans(model, whole) if model else [[] for _ in whole]
    return [(f, sorted([*f, *_added(t, f, s)])) for t, f, s in zip(whole, fixed, seen)]


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(text: Column, model: dict | None) -> Column:
    """A struct of two arrays of spans: ``matched`` by the patterns, and ``found`` in all."""
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    kind = pa.struct({"matched": pa.list_(span), "found": pa.list_(span)})
    listed = lambda spans: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]

    @F.arrow_udf(f"struct<matched:{_SPANS},found:{_SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([{"matched": listed(a), "found": listed(b)} for a, b in find_spans(texts.to_pylist(), model)], kind)

    return find(text)


def redact(docs: DataFrame, model: dict | None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets."""

    def clean(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for span in sorted(spans, key=lambda s: (s.start, -s.end)):
            if span.end > done:
                out += [text[done : span.start], f"<{KINDS[span.kind].upper()}>"] if span.start >= done else []
                done = span.end
        return "".join([*out, text[done:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        return pa.array([None if t is None else clean(t, s) for t, (_, s) in zip(whole, find_spans(whole, model))], pa.string())

    bound_batches(docs.sparkSession)
    return docs.withColumn("text", replace(F.col("text")))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document of the ``documents`` table."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    bound_batches(spark)
    found = docs.select("doc_id", personal_data(F.col("text"), train_tagger(docs)).alias("spans")).select("doc_id", "spans.*")
    count = lambda kind: F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written("matched"), 256).alias("base_sha256"), written("found").alias("spans")
    )
