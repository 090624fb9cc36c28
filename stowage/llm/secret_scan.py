"""Finding secrets in texts: fixed patterns and a conditional random field.

The patterns find the well-known kinds.  The field adds secrets written in ways
that no pattern has: it tags words as begin, inside or outside of a secret from
their shape, the words before and after, and how the whole text looks.  It
learns from texts with pattern matches, and from copies of these in which each
secret is spelt anew so that no pattern finds it.  The best tagging of a text is
found by the Viterbi algorithm.
"""

from __future__ import annotations

import random
import re
import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.mapped import map_texts
from stowage.llm.text_arrays import IS_SPACE, text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "learned")

#: Texts that the field learns from, in expectation, and words on either side.
TRAINING_TEXTS, AROUND = 6_000, 12
#: Most training windows that reach the driver.
WINDOWS = 2_000

#: How often each text with secrets is spelt anew, and their new characters and lengths.
TIMES = 4
SPELLINGS = (string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/-_")
SPELT = (16, 48)

OUTSIDE, BEGIN, INSIDE = 0, 1, 2

_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 0x30) & (_BYTE <= 0x39)
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_LOWER = (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_SIGN = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~_DIGIT & ~_UPPER & ~_LOWER
_SET = np.isin(_BYTE, np.frombuffer(b":=", np.uint8))

#: Features: own shape, shape of the word before and after, whether a word that
#: sets a value stands just before, and the share of such words in the text.
SHAPES = 4 * 4 * 3 * 3
N_FEATURES = 3 * (SHAPES + 1) + 4 + 4


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of pattern matches, leftmost and non-overlapping per kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (one row each), the words' first and last
    byte in the data, and each text's bounds in words."""
    data, offsets = text_bytes(texts)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = inside[begin]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, 5), np.int32), starts, starts, bounds
    length = np.add.reduceat(inside.view(np.uint8), starts, dtype=np.int32)
    digits, upper, signs = (np.add.reduceat(of[data].view(np.uint8), starts, dtype=np.int32) for of in (_DIGIT, _UPPER, _SIGN))
    shape = np.digitize(length, (8, 16, 28))
    shape = shape * 4 + np.minimum(digits, 1) + (digits * 8 > length) + (digits * 2 > length)
    shape = shape * 3 + np.minimum(upper, 1) + (upper * 8 > length)
    shape = shape * 3 + np.minimum(signs, 1) + (signs * 4 > length)
    sets = np.add.reduceat(_SET[data].view(np.uint8), starts, dtype=np.int32) > 0
    short = sets & (length <= 12)
    before, after, given = (np.full(len(starts), x) for x in (SHAPES, SHAPES, 0))
    before[1:], after[:-1], given[1:] = shape[:-1], shape[1:], short[:-1]
    given += 2 * sets
    ends = bounds[1:][np.diff(bounds) > 0]
    heads = bounds[:-1][np.diff(bounds) > 0]
    before[heads], after[ends - 1], given[heads] = SHAPES, SHAPES, given[heads] & 2
    share = np.add.reduceat(sets, heads, dtype=np.int64) / (ends - heads)
    file = np.repeat(np.digitize(share, (1e-9, 0.01, 0.1)), ends - heads)
    step = SHAPES + 1
    features = np.stack([shape, step + before, 2 * step + after, 3 * step + given, 3 * step + 4 + file], 1)
    return features.astype(np.int32), starts, starts + length, bounds


def _to_bytes(text: str, at: int) -> int:
    return at if text.isascii() else len(text[:at].encode())


def secret_values(text: str) -> list[tuple[int, int]]:
    """(start, end) of what the patterns find, without the names of assigned values."""
    values = []
    for start, end, kind in pattern_spans(text):
        if kind == 0:
            start = ASSIGN.match(text, start).start(2)
        if not values or start >= values[-1][1]:
            values.append((start, end))
    return values


def spelt_anew(text: str, values: list[tuple[int, int]], nth: int) -> tuple[str, list[tuple[int, int]]]:
    """The text with other secrets in place of its own, and where they stand.
    The `nth` spelling of a secret is always the same, so reruns agree."""
    parts, places, at, length = [], [], 0, 0
    for start, end in values:
        draw = random.Random(f"{nth} {text[start:end]}")
        new = "".join(draw.choices(draw.choice(SPELLINGS), k=draw.randint(*SPELT)))
        length += start - at
        places.append((length, length + len(new)))
        parts += [text[at:start], new]
        at, length = end, length + len(new)
    return "".join([*parts, text[at:]]), places


def _windows(texts: pa.Array, plain: list[str], values: list[list[tuple[int, int]]]) -> list[list[dict]]:
    """Features and tags around each of the `values` and the longest other word."""
    features, starts, stops, bounds = word_features(texts)
    _, offsets = text_bytes(texts)
    out = []
    for i, text in enumerate(plain):
        low, high = bounds[i], bounds[i + 1]
        tags, centres, rows = np.zeros(high - low, np.int8), [], []
        for start, end in values[i]:
            a = np.searchsorted(stops[low:high], offsets[i] + _to_bytes(text, start), side="right")
            b = np.searchsorted(starts[low:high], offsets[i] + _to_bytes(text, end))
            tags[a:b] = INSIDE
            tags[a : a + 1] = BEGIN
            centres.append(a)
        if high > low:
            centres.append(int(np.where(tags > 0, 0, stops[low:high] - starts[low:high]).argmax()))
        for c in centres:
            a, b = max(0, c - AROUND), min(high - low, c + AROUND + 1)
            rows.append({"features": features[low + a : low + b].ravel().tolist(), "tags": tags[a:b].tolist()})
        out.append(rows)
    return out


def training_windows(texts: pa.Array) -> list:
    """Words around every secret, as found and spelt anew, and around the longest
    other word of every text, with their tags."""
    plain = texts.to_pylist()
    values = [secret_values(text) for text in plain]
    out = _windows(texts, plain, values)
    for i, found in enumerate(values):
        for n in range(TIMES if found else 0):  # one at a time, as texts can be long
            text, places = spelt_anew(plain[i], found, n)
            out[i] += _windows(pa.array([text], pa.string()), [text], [places])[0]
    kind = pa.struct([("features", pa.list_(pa.int32())), ("tags", pa.list_(pa.int32()))])
    return [pa.array(out, pa.list_(kind))]


def fit(windows: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, tag) and moves (tag, tag) of most conditional
    likelihood, by gradient ascent with forward and backward sums over all
    windows at once."""
    weights, moves = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -30.0  # a secret has a beginning
    weights[:, OUTSIDE] = 0.5
    if not windows:
        return weights, moves
    n, steps = len(windows), max(len(t) for _, t in windows)
    features, tags = np.zeros((n, steps, 5), np.int64), np.zeros((n, steps), np.int64)
    real = np.zeros((n, steps), bool)
    for i, (f, t) in enumerate(windows):
        features[i, : len(t)], tags[i, : len(t)], real[i, : len(t)] = f.reshape(-1, 5), t, True
    told = np.eye(3)[tags] * real[..., None]
    pairs = np.einsum("nsa,nsb->ab", told[:, :-1], told[:, 1:])
    speeds = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(rounds):
        score = np.where(real[..., None], weights[features].sum(2), 0.0)
        emit = np.exp(score - score.max(2, keepdims=True))
        go = np.exp(moves)
        ahead, back = np.zeros((n, steps, 3)), np.ones((n, steps, 3))
        ahead[:, 0] = emit[:, 0] * (1, 1, 0)
        for s in range(steps):
            if s:
                ahead[:, s] = np.where(real[:, s, None], ahead[:, s - 1] @ go * emit[:, s], ahead[:, s - 1])
            ahead[:, s] /= ahead[:, s].sum(1, keepdims=True)
        for s in range(steps - 2, -1, -1):
            back[:, s] = np.where(real[:, s + 1, None], (back[:, s + 1] * emit[:, s + 1]) @ go.T, 1.0)
            back[:, s] /= back[:, s].sum(1, keepdims=True)
        both = ahead * back
        both = both / both.sum(2, keepdims=True) * real[..., None]
        joint = ahead[:, :-1, :, None] * go * (emit * back)[:, 1:, None, :] * real[:, 1:, None, None]
        joint = (joint / np.maximum(joint.sum((2, 3), keepdims=True), 1e-300)).sum((0, 1))
        rest = (told - both).reshape(-1, 3)
        slope = np.stack([np.bincount(features.ravel(), np.repeat(rest[:, k], 5), N_FEATURES) for k in range(3)], 1)
        for value, change, seen in ((weights, slope / n - penalty * weights, speeds[0]), (moves, (pairs - joint) / n - penalty * moves, speeds[1])):
            seen += change**2
            value += 0.5 * change / np.sqrt(seen)
        moves[OUTSIDE, INSIDE] = -30.0
    return weights, moves


def best_tags(score: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi: the tags of most total score; a text starts as if after OUTSIDE."""
    m = moves.tolist()
    best, came = [0.0, -1e30, -1e30], []
    for row in score.tolist():
        now, at = [0.0] * 3, [0] * 3
        for k in range(3):
            a, b, c = best[0] + m[0][k], best[1] + m[1][k], best[2] + m[2][k]
            at[k] = 0 if a >= b and a >= c else 1 if b >= c else 2
            now[k] = (a, b, c)[at[k]] + row[k]
        best = now
        came.append(at)
    tag = best.index(max(best))
    out = []
    for at in reversed(came):
        out.append(tag)
        tag = at[tag]
    return out[::-1]


def find_in_texts(texts: pa.Array, weights: np.ndarray, moves: np.ndarray) -> list:
    """All spans of each text as (start, end, kind), in code points."""
    features, starts, stops, bounds = word_features(texts)
    score = weights[features[:, 0]].copy()
    for k in range(1, 5):
        score += weights[features[:, k]]
    # A stretch of tags other than OUTSIDE can only win where a word in it gains
    # more than the moves can cost at least; texts without one need no search.
    gain = score[:, 1:].max(1) - score[:, 0] if len(score) else np.zeros(0)
    stay = moves[0, 0]
    inner = max(moves[1, 1], moves[1, 2], moves[2, 1], moves[2, 2]) - stay
    edge = moves[0, 1] + max(moves[1, 0], moves[2, 0], 0.0) - 2 * stay if len(score) else 0.0
    able = gain + max(inner, 0.0) + max(edge, 0.0) > 0
    text_of = np.searchsorted(bounds, np.flatnonzero(able), side="right") - 1
    _, offsets = text_bytes(texts)
    data = text_bytes(texts)[0]
    searched = set(text_of.tolist())
    out = []
    for i, text in enumerate(texts.to_pylist()):
        spans = pattern_spans(text)
        if i in searched:
            low, high = bounds[i], bounds[i + 1]
            tags = best_tags(score[low:high], moves)
            k = 0
            while k < len(tags):
                if tags[k] == OUTSIDE:
                    k += 1
                    continue
                last = k
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                a, b = starts[low + k], stops[low + last]
                start = len(data[offsets[i] : a].tobytes().decode())
                word = data[a:b].tobytes().decode()
                start += len(word) - len(word.lstrip("\"'`([{<,;"))
                end = start + len(word.strip("\"'`([{<>}]),;.!?"))
                if end > start and all(end <= s or start >= e for s, e, _ in spans if _ < 3):
                    spans.append((start, end, 3))
                k = last + 1
        out.append([{"start": s, "stop": e, "kind": KINDS[k]} for s, e, k in sorted(spans, key=lambda s: (s[0], s[2]))])
    return [pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())])))]


def learn_secrets(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on about TRAINING_TEXTS texts, chosen by hash so that
    reruns choose the same, and at most WINDOWS windows from them."""
    rows = docs.select(F.col(text).alias("text")).withColumn("order", F.xxhash64("text"))
    share = min(1.0, TRAINING_TEXTS / max(docs.count(), 1))
    some = rows.filter(F.pmod("order", F.lit(1 << 20)) < max(1, int(share * (1 << 20))))
    made = map_texts(some, "text", ["order"], "windows array<struct<features: array<int>, tags: array<int>>>", training_windows)
    made = made.select("order", F.posexplode("windows").alias("place", "w"))
    told = F.exists("w.tags", lambda t: t > 0)
    few = made.filter(told).orderBy(F.xxhash64("order", "place"), "order", "place").limit(WINDOWS // 2)
    more = made.filter(~told).orderBy(F.xxhash64("order", "place"), "order", "place").limit(WINDOWS // 2)
    return fit([(np.array(r["w"]["features"]), np.array(r["w"]["tags"])) for r in [*few.collect(), *more.collect()]])


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every document and `secrets`, its spans by start:
    array of (start, stop, kind), in code points, stop exclusive.

    Null and empty texts have none; repeated rows get the same spans; an empty
    table gives an empty one.  Spans of the learned kind never touch others.
    """
    weights, moves = learn_secrets(docs, text)
    fields = "secrets array<struct<start: long, stop: long, kind: string>>"
    return map_texts(docs, text, keep, fields, partial(find_in_texts, weights=weights, moves=moves))


def _without(texts: pa.Array, weights: np.ndarray, moves: np.ndarray, mark: str) -> list:
    out = []
    for text, spans in zip(texts.to_pylist(), find_in_texts(texts, weights, moves)[0].to_pylist(), strict=True):
        parts, at = [], 0
        for s in spans:
            if s["stop"] <= at:
                continue
            parts += [text[at : s["start"]], mark] if s["start"] >= at else []
            at = s["stop"]
        out.append("".join([*parts, text[at:]]))
    return [out]


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mark`; a null text becomes
    empty.  A column n_chars, where there is one, counts the new text.

    Every row stays, repeated ones with the same new text; an empty table stays
    empty.
    """
    weights, moves = learn_secrets(docs, text)
    work = partial(_without, weights=weights, moves=moves, mark=mark)
    clean = map_texts(docs, text, docs.columns, f"`{text}` string", work)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def documents_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, a digest of
    those, and all spans as kind:start:stop."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    known = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.withColumn("known", known).select(
        "doc_id",
        *[_number_of(k) for k in KINDS[:3]],
        F.sha2(_joined("known").cast("binary"), 256).alias("base_sha256"),
        _joined("secrets").alias("spans"),
        _number_of(KINDS[3]),
    )
