"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merges of a tokenizer file are compiled into a deterministic automaton over
tokens: a state is the token read last, an arc is a token that may follow it.
It starts with one state per byte and every arc present. Each merge ``x y -> z``
then adds one gadget, in merge order:

* the arc ``x -> y`` goes away, since that pair would have been merged;
* ``z`` may follow whatever ``x`` may follow, after that removal;
* after ``z`` comes whatever could follow ``y`` before that removal.

Written out, the arcs of a 50,000-token vocabulary are billions of bits, nearly
all of them copies. The automaton therefore keeps one row per gadget (what was
copied, from which token, at which merge) and follows these rows to answer
whether an arc exists. Arcs that texts really use are kept in a table.

A text has exactly one accepted path, the BPE encoding. Decoding concatenates
the arc labels of a path.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text into words before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_split = regex.compile(SPLIT_PATTERN).findall

#: A space between two other characters always starts a word, so a text may be cut before it.
_cut = regex.compile(r"(?<=\S) (?=\S)").split

#: Entries of a worker's tables of known stretches and arcs, and the longest stretch that is kept. What a full table of stretches holds is forgotten
#: unless it is used again before the next one is full; results don't depend on it.
TABLE_ENTRIES, LONGEST_KEPT = 200_000, 64

#: Bytes of text that a worker encodes or decodes at once, so that memory stays small; a longer text goes alone.
BYTES_AT_ONCE = 4_000_000

#: Tokens that start with the same bytes, up to so many, are tried together.
HEAD = 4


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def letter_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for."""
    return bytes(map(_BYTES.__getitem__, token))


_BYTES = _bytes_by_letter()


class TokenAutomaton:
    """Deterministic automaton that accepts exactly the BPE encodings of a merge list."""

    def __init__(self, base: dict[bytes, int]):
        self.ids = dict(base)  # label -> token
        self.labels = {token: label for label, token in base.items()}
        self.born = dict.fromkeys(base.values(), -1)  # merge that made the token; -1: a byte
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}  # arc -> merge that took it away
        self.special: dict[str, int] = {}
        self._arcs: dict[int, bool] = {}
        self._paths: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}
        self._reach: dict[bytes, int] = {}

    def add_merge(self, x: int, y: int, z: int) -> None:
        """Add the gadget of the merge ``x y -> z``."""
        label = self.labels[x] + self.labels[y]
        if z in self.born or label in self.ids:
            raise ValueError(f"two merges make the token {label!r}")
        self.removed[x, y] = len(self.parts)
        self.born[z] = len(self.parts)
        self.parts[z] = (x, y)
        self.ids[label] = z
        self.labels[z] = label

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Compile a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _bytes_by_letter()
        automaton = cls({bytes([b]): vocab[letter] for letter, b in letters.items() if letter in vocab})
        for merge in spec["model"]["merges"]:
            x, y = merge.split(" ") if isinstance(merge, str) else merge
            automaton.add_merge(vocab[x], vocab[y], vocab[x + y])
        for token in spec.get("added_tokens") or ():
            automaton.special[token["content"]] = token["id"]
            automaton.labels[token["id"]] = token["content"].encode()
        return automaton

    def reach(self) -> dict[bytes, int]:
        """Size of the longest token by the bytes it starts with, up to ``HEAD``."""
        if not self._reach:
            for label in self.ids:
                head = label[:HEAD]
                self._reach[head] = max(self._reach.get(head, 0), len(label))
            for head in [head for head in self._reach if len(head) == HEAD]:
                for k in range(2, HEAD):
                    self._reach.setdefault(head[:k], k - 1)
        return self._reach

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: follow the copies back to the bytes they came from."""
        born, until = self.born, len(self.parts)
        while True:
            if self.removed.get((state, token), until) < until:
                return False
            made, added = born[state], born[token]
            if made > added:
                state, until = self.parts[state][1], made
            elif added >= 0:
                token, until = self.parts[token][0], added + 1
            else:
                return True

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The accepted path over ``word``.

        A prefix has one accepted path, so a position is reached in one state
        only, and one that led nowhere needs no second visit.
        """
        ids, arcs, reach, size = self.ids, self._arcs, self.reach(), len(word)
        if word in ids:  # a token is the encoding of its own label
            return (ids[word],)
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, state = 0, -1
        end = at + (reach.get(word[at : at + 4]) or reach.get(word[at : at + 3]) or 2)
        while at < size:
            while end > at:
                token = ids.get(word[at:end])
                if token is not None and end not in dead:
                    if state < 0:
                        break
                    arc = state << 32 | token
                    allowed = arcs.get(arc)
                    if allowed is None:
                        if len(arcs) >= TABLE_ENTRIES:
                            arcs.clear()
                        allowed = arcs[arc] = self.has_arc(state, token)
                    if allowed:
                        break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, state = end, token
                end = at + (reach.get(word[at : at + 4]) or reach.get(word[at : at + 3]) or 2)
                if end > size:
                    end = size
            elif path:
                dead.add(at)
                path.pop()
                at, end, state = starts.pop(), at - 1, path[-1] if path else -1
            else:
                raise ValueError(f"the vocabulary has no token for a byte of {word[:40]!r}")
        return tuple(path)

    def path(self, stretch: str) -> tuple[int, ...]:
        """Path over a part of a text that starts and ends where words do."""
        known = self._paths.get(stretch)
        if known is None:
            known = self._older.get(stretch)
            if known is None:
                known = self._new_path(stretch)
            if len(stretch) <= LONGEST_KEPT:
                if len(self._paths) >= TABLE_ENTRIES:
                    self._older, self._paths = self._paths, {}
                self._paths[stretch] = known
        return known

    def _new_path(self, stretch: str) -> tuple[int, ...]:
        if stretch[0] == " " and stretch[1:].isalpha():
            return self.encode_word(stretch.encode())
        words = _split(stretch)
        return self.encode_word(stretch.encode()) if len(words) == 1 else tuple(chain.from_iterable(map(self.path, words)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of one text; special tokens written out in it count as such."""
        pieces = [text or ""]
        if any(content in pieces[0] for content in self.special):
            either = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
            pieces = regex.split(f"({either})", pieces[0])
        ids: list[int] = []
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                first, *rest = _cut(piece)
                ids += self.path(first)
                for stretch in rest:
                    ids += self.path(" " + stretch)
        return ids

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Token ids of many texts as lists. Each different stretch between two spaces is looked up once."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        stretches = split.flatten().dictionary_encode()
        codes = stretches.indices.to_numpy().copy()
        # An empty path marks a stretch with white space at an edge, where the text can't be cut.
        paths = [
            self.path(" " + stretch) if stretch and not (stretch[0].isspace() or stretch[-1].isspace()) else ()
            for stretch in stretches.dictionary.to_pylist()
        ]
        whole = np.array([not path for path in paths], bool)[codes]
        first = bounds[:-1]
        whole[first] = False
        uncut = np.logical_or.reduceat(whole, first) if len(first) else np.zeros(0, bool)
        for content in self.special:
            uncut |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        # The first stretch has no space before it; a text that can't be cut is encoded as a whole in its place.
        starts = split.flatten().take(pa.array(first)).to_pylist()
        uncut |= np.fromiter((start[-1:].isspace() for start in starts), bool, len(starts))
        codes[np.repeat(uncut, np.diff(bounds))] = len(paths)
        paths.append(())
        codes[first] = len(paths) + np.arange(len(first))
        paths += [
            self.encode(texts[k].as_py()) if uncut[k] else self.path(start) if start else ()
            for k, start in enumerate(starts)
        ]
        sizes = np.fromiter(map(len, paths), np.int64, len(paths))
        values = np.fromiter(chain.from_iterable(paths), np.int32, sizes.sum())
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), values[places])

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """Text of each list of ids: arc labels in order. Bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        labels = self._label_array()
        flat = lists.flatten()
        known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(labels))), flat, None)
        texts = _joined(lists, labels.take(known).fill_null(b""), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())

    def _label_array(self) -> pa.Array:
        return pa.array([self.labels.get(k) for k in range(max(self.labels) + 1)], pa.binary())

    def __getstate__(self):
        return self.__dict__ | {"_arcs": {}, "_paths": {}, "_older": {}, "_reach": {}}


def _joined(lists: pa.Array, labels: pa.Array, between: bytes | str) -> pa.Array:
    """One string for each list, from a label for each of its ids; empty for a null list."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, labels), between)


def _portions(values: pa.Array, sizes: pa.Array, most: int) -> Iterator[pa.Array]:
    """Parts of an array in order, each of about ``most`` by the values' sizes."""
    portion = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(values)]
    return (values[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


class Tokenizer:
    """A compiled tokenizer that Spark's workers share: its size is that of the vocabulary, whatever the corpus."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.shared = spark.sparkContext.broadcast(TokenAutomaton.from_file(path or default_tokenizer_file()))

    def encode(self, text: Column) -> Column:
        """Token ids of each text; a null text has none."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            parts = [shared.value.encode_texts(part) for part in _texts_at_once(texts)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        # Spark keeps what a nondeterministic function returned, where it would encode again for every use.
        return encoded.asNondeterministic()(text)

    def count(self, text: Column) -> Column:
        """Number of tokens of each text; 0 for a null text."""
        shared = self.shared

        @F.arrow_udf("long")
        def counted(texts: pa.Array) -> pa.Array:
            parts = [pc.list_value_length(shared.value.encode_texts(part)) for part in _texts_at_once(texts)]
            return pa.concat_arrays(parts).cast(pa.int64()) if parts else pa.array([], pa.int64())

        return counted.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Text of each list of token ids; a null list gives an empty text."""
        shared = self.shared

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            portions = _portions(lists, pc.list_value_length(lists), BYTES_AT_ONCE // 4)
            parts = [shared.value.decode_all(part) for part in portions]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256`` of each text.

        Encodes, decodes and digests in one function, so that a task has one
        worker and no token leaves it.
        """
        shared = self.shared

        @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digests(texts: pa.Array) -> pa.Array:
            automaton = shared.value
            numbers = pa.array(map(str, range(max(automaton.labels) + 1)), pa.string())
            found: list[tuple[int, str, str]] = []
            for part in _texts_at_once(texts):
                ids = automaton.encode_texts(part)
                written = _joined(ids, numbers.take(ids.flatten()), ",").cast(pa.binary())
                decoded = automaton.decode_all(ids).cast(pa.binary())
                sizes = pc.list_value_length(ids).to_pylist()
                found += zip(sizes, map(_sha256, written), map(_sha256, decoded), strict=True)
            columns = zip(*found, strict=True) if found else ((), (), ())
            kinds = (pa.int64(), pa.string(), pa.string())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

        return digests.asNondeterministic()(text)


def _texts_at_once(texts: pa.Array) -> Iterator[pa.Array]:
    return _portions(texts, pc.binary_length(texts), BYTES_AT_ONCE)


def _sha256(value: pa.Scalar) -> str:
    return hashlib.sha256(value.as_buffer()).hexdigest()


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array) and ``n_tokens`` to documents with a ``text``.

    Every row stays, in one pass without a shuffle. Null and empty texts get an
    empty array. Columns that already have one of the two names are replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file)
    encoded = docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
