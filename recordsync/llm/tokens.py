"""Token ids of whole texts, for the packing and record-writing operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordsync.llm.batches import in_chunks

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Words, and as many runs of letters, that a worker remembers before it forgets those not in use; takes up to about 200 MB.
REMEMBERED_WORDS = 500_000
#: Characters of texts that are encoded together.
READ_CHARS = 4 << 20
#: Longer runs, such as paragraphs of scripts without spaces, are encoded each time and not remembered.
LONGEST_WORD = 40
#: Characters that are encoded in one call; bounds the memory that it takes.
ENCODED_CHARS = 100_000
#: Characters at which Python splits a text, though they are no white space to tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Texts that tell whether a tokenizer joins across white space.
PROBES = ["The quick fox", " a  b ", "It's 42,\n\nand so on.", "x-y (z) A.B. ~ #1", "na\u00efve \u65e5\u672c \u8a9e", "MR smith\nthe end ",
          "It" + "It".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in SEPARATORS) + "It"]
#: Latin, Greek and Cyrillic letters.
LETTERS = [c for c in map(chr, range(0x530)) if c.isalpha()]


def in_batches(words: list[str]) -> Iterator[list[str]]:
    """The words in order, in lists of bounded length."""
    start = held = 0
    for k, word in enumerate(words):
        held += len(word) + 3
        if held > ENCODED_CHARS:
            yield words[start:k + 1]
            start, held = k + 1, 0
    yield words[start:]


def learn(known: dict[str, bytes], wanted: set[str], encode: Callable[[list[str]], list[bytes]]) -> None:
    """Add the ids of wanted words that are not known yet; if they become too many, all others are forgotten."""
    new = [word for word in wanted if word not in known]
    if len(known) + len(new) > REMEMBERED_WORDS:
        for word in known.keys() - wanted:
            del known[word]
    known.update(zip(new, encode(new), strict=True))


class WordEncoder:
    """Encodes a text as little-endian unsigned 32-bit ids.

    Tokenizers that never join across white space give the same ids for a text
    as for its words one after the other.  Words repeat, so each is encoded
    once and its ids are remembered; runs of letters are remembered as the
    model gets them, whatever their case and closing marks.  Tokenizers that do
    join across white space, as the probes show, get every text whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.known_runs: dict[str, bytes] = {}
        self.by_word = self._ids(PROBES) == [b"".join(self._ids(p.split())) for p in PROBES]
        # A mark that is one token wherever it stands tells many words apart that are encoded together.
        tilde = self._ids(["~"])[0]
        single = len(tilde) == 4 and self._ids(["It ~ etc"]) == [b"".join(self._ids(["It", "~", "etc"]))]
        self.separator = int.from_bytes(tilde, "little") if self.by_word and single else None
        # Where closing marks are tokens of their own, fewer words need encoding.
        marks = [*string.punctuation, "...", "?!", "'\",", string.punctuation]
        self.marks = string.punctuation if all(self._ids(["Etc" + m]) == [b"".join(self._ids(["Etc", m]))] for m in marks) else ""
        self.spelling = self._letter_spelling()
        self.letters = frozenset(map(chr, self.spelling))
        self.mark_ids = lru_cache(10_000)(lambda mark: self._ids([mark])[0])

    def _letter_spelling(self) -> dict[int, str]:
        """How the tokenizer hands letters to its model, if it hands on a run of letters as a whole; else nothing."""
        prepare, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not (self.by_word and prepare and split):
            return {}
        pieces = {ord(c): split.pre_tokenize_str(prepare.normalize_str(c)) for c in LETTERS}
        spelling = {c: found[0][0] for c, found in pieces.items() if len(found) == 1}
        run = "".join(map(chr, spelling))
        runs = [run, run[::-1], "The", "etc", "MR", "na\u00efve"]
        return spelling if self._ids(runs) == self._run_ids([r.translate(spelling) for r in runs]) else {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [np.array(ids, dtype="<u4").tobytes() for ids in found]

    def _run_ids(self, spelled: list[str]) -> list[bytes]:
        """The ids of runs of letters, spelled as the model gets them."""
        ids, ends = [], [0]
        for run in spelled:
            if run:
                ids += [token.id for token in self.model.tokenize(run)]
            ends.append(4 * len(ids))
        raw = np.array(ids, dtype="<u4").tobytes()
        return [raw[a:b] for a, b in pairwise(ends)]

    def _joined_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words without a tilde; one call encodes them all."""
        if self.separator is None or not words:
            return self._ids(words)
        raw = self._ids([" ~ ".join(words)])[0]
        ends = (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == self.separator)).tolist()
        return [raw[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(raw)])]

    def _rule_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words that need all of the tokenizer's rules."""
        found = {}
        plain, marked = [w for w in words if "~" not in w], [w for w in words if "~" in w]
        for encode, some in (self._joined_ids, plain), (self._ids, marked):
            for batch in in_batches(some):
                found.update(zip(batch, encode(batch), strict=True))
        return [found[word] for word in words]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word; runs of letters go straight to the tokenizer's model, all else through its rules."""
        marks, is_run, spelling, mark_ids = self.marks, self.letters.issuperset, self.spelling, self.mark_ids
        stems = [word.rstrip(marks) for word in words]
        runs = [stem.translate(spelling) if len(word) <= LONGEST_WORD and is_run(stem) else None for word, stem in zip(words, stems)]
        others = {word for word, run in zip(words, runs) if run is None}
        long = [word for word in others if len(word) > LONGEST_WORD]
        learn(self.known_runs, set(runs) - {None}, self._run_ids)
        learn(self.known, others.difference(long), self._rule_ids)
        known, known_runs, found = self.known, self.known_runs, dict(zip(long, self._rule_ids(long)))
        return [(known_runs[run] if len(word) == len(stem) else known_runs[run] + mark_ids(word[len(stem):])) if run is not None
                else known[word] if len(word) <= LONGEST_WORD else found[word] for word, stem, run in zip(words, stems, runs)]

    def goes_by_word(self, text: str) -> bool:
        """Whether a text's ids are those of the words that Python splits it into."""
        return self.by_word and not any(map(text.__contains__, SEPARATORS))

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a word is looked up once, however many of the texts hold it."""
        whole = {k: self._ids([text])[0] for k, text in enumerate(texts) if not self.goes_by_word(text)}
        split = pc.utf8_split_whitespace(pa.array(["" if k in whole else text for k, text in enumerate(texts)], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.word_ids(words), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        return [whole.get(k, found) for k, found in enumerate(joined)]

    def encode_rows(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Rows of an id and a text, in order, with the text's ids in its place; a null text has none."""
        for chunk in in_chunks(rows, READ_CHARS):
            yield from zip([doc_id for doc_id, _ in chunk], self.encode_all([text or "" for _, text in chunk]))


class TokenCounter(WordEncoder):
    """Counts the tokens of texts and of words."""

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4

    def count_words(self, words: list[str]) -> Iterator[int]:
        for k in range(0, len(words), 10_000):
            yield from (len(ids) // 4 for ids in self.word_ids(words[k:k + 10_000]))


@lru_cache(maxsize=1)
def kept(kind: type[WordEncoder], definition: str) -> WordEncoder:
    """What the worker keeps from task to task; only one, as its words take much memory."""
    return kind(definition)


def encoder(definition: str) -> WordEncoder:
    return kept(WordEncoder, definition)


def counter(definition: str) -> TokenCounter:
    return kept(TokenCounter, definition)


def tokenizer_definition(path: str) -> str:
    """A tokenizer file's content; tasks get it with their code, so that only the driver reads the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
