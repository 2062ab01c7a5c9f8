"""Hashed features of texts, kept as compact rows, and small models over them."""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache

import numpy as np

#: Places that features are hashed to.
N_FEATURES = 1 << 16
#: Words whose features a worker remembers before it starts anew.
REMEMBERED_WORDS = 300_000
MARKS = re.compile(r"\W+$")
ASCII_MARKS = "".join(c for c in map(chr, range(128)) if not c.isalnum() and c != "_")
#: Longer runs without white space count by their parts, not as words.
LONGEST_WORD = 30
#: Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def place(feature: str, start: int = 0) -> int:
    """Where a feature is hashed to; ``start`` is the checksum of what stands before it."""
    return zlib.crc32(feature.encode("utf-8", "surrogatepass"), start) % N_FEATURES


FIRST_LETTERS, WHOLE_WORD = zlib.crc32(b"w:"), zlib.crc32(b"v:")


@lru_cache(maxsize=4096)
def written_place(form: str, marks: str) -> int:
    return place(f"f:{form}{marks}")


def word_features(word: str) -> tuple[int, ...]:
    """The whole word and its first letters, whatever their case, and how it is written.

    Long runs and scripts without spaces give all their overlapping parts of
    two and four characters instead.
    """
    low = word.lower()
    if word.isascii():
        whole = low.rstrip(ASCII_MARKS)
        marks = low[len(whole):]
    else:
        marks = "" if word[-1:].isalnum() else (MARKS.search(word) or [""])[0]
        whole = low[:len(word) - len(marks)]
    written = written_place("A" if word.isupper() and len(word) > 2 else "a", marks[:3])
    if len(word) > LONGEST_WORD or not word.isascii() and UNSPACED.search(word):
        parts = {low[k:k + n] for n in (2, 4) for k in range(max(1, len(low) - n + 1))}
        return *{place("g:" + part) for part in parts}, written
    whole = whole or low
    first = place(low[:5], FIRST_LETTERS)
    return (first, place(whole, WHOLE_WORD), written) if len(whole) > 5 else (first, written)


class KnownWords(dict):
    """Packed places of words, found when first asked for; long runs are not remembered."""

    def __missing__(self, word: str) -> bytes:
        places = word_features(word)
        packed = struct.pack(f"<{len(places)}H", *places)
        if len(word) <= LONGEST_WORD:
            self[word] = packed
        return packed


_known = KnownWords()


def text_features(text: str | None) -> np.ndarray:
    """Places of the features that occur in a whole text, in order and without repeats."""
    words = (text or "").split()
    distinct = set(words)
    if len(_known) > REMEMBERED_WORDS:
        _known.clear()
    return distinct_places(np.frombuffer(b"".join(map(_known.__getitem__, distinct)), "<u2"), len(distinct), len(words))


def distinct_places(found: np.ndarray, n_distinct: int, n_words: int) -> np.ndarray:
    """The places of a text's words and of how often they repeat, in order and without repeats."""
    found = np.sort(np.append(found, np.uint16(place(f"r:{10 * n_distinct // max(1, n_words)}"))))
    return found[np.append(True, found[1:] != found[:-1])]


def layout_features(text: str | None, **fields: object) -> np.ndarray:
    """Places for what is known about a page beside its words: its fields, size and layout, in coarse steps."""
    text = text or ""
    lines = text.split("\n")
    letters = sum(map(text.count, "!|#*$%&<>{}=_~^")) / max(1, len(text))
    step = {"chars": len(text).bit_length(), "lines": len(lines).bit_length(), "width": (len(text) // len(lines)).bit_length(),
            "signs": int(np.log2(1 + 1000 * letters)), "spaces": 50 * text.count(" ") // max(1, len(text)),
            "ends": 40 * sum(map(text.count, ".!?")) // max(1, text.count(" "))}
    found = {place(f"{k}:{v}") for k, v in [*fields.items(), *step.items()]}
    return np.sort(np.fromiter(found, "<u2", len(found)))


def stacked(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All places one after the other, and the row that each belongs to."""
    sizes = [len(r) // 2 for r in rows]
    return np.frombuffer(b"".join(rows), "<u2").astype(np.int64), np.repeat(np.arange(len(rows)), sizes)


def telling(places: np.ndarray, owner: np.ndarray, y: np.ndarray, n_classes: int, least: float = 6.0) -> np.ndarray:
    """Features that some class has far more or less often than chance would give it (in standard deviations)."""
    seen = np.stack([np.bincount(places[y[owner] == c], minlength=N_FEATURES) for c in range(n_classes)], axis=1)
    expected = seen.sum(axis=1, keepdims=True) * (np.bincount(y, minlength=n_classes) / max(1, len(y)))
    return (np.abs(seen - expected) > least * np.sqrt(expected + 1)).any(axis=1)


def fit_softmax(rows: list[bytes], y: np.ndarray, n_classes: int, steps: int = 150, rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (place, class) and class offsets of a multinomial logistic model of the telling features."""
    places, owner = stacked(rows)
    used = telling(places, owner, y, n_classes)
    owner, places = owner[used[places]], places[used[places]]
    weights, offsets = np.zeros((N_FEATURES, n_classes)), np.log((np.bincount(y, minlength=n_classes) + 1) / (len(y) + n_classes))
    mean, square, truth = np.zeros_like(weights), np.zeros_like(weights), np.eye(n_classes)[y]
    for k in range(1, steps + 1 if len(rows) else 1):
        error = softmax(scores(places, owner, len(rows), weights, offsets)) - truth
        gradient = np.stack([np.bincount(places, error[owner, c], N_FEATURES) for c in range(n_classes)], axis=1) / len(rows) + ridge * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
        offsets = offsets - rate * error.mean(axis=0)
    return weights, offsets


def scores(places: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(owner, w[places], n) + b for w, b in zip(weights.T, offsets)], axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(rows: list[bytes], weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class probabilities of each row."""
    places, owner = stacked(rows)
    return softmax(scores(places, owner, len(rows), weights, offsets))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients of a small logistic model, the constant last."""
    x = np.column_stack([x, np.ones(len(x))])
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
        b += np.clip(step, -5, 5)
    return b
