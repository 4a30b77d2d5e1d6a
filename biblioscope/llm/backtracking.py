"""Exact BPE encoding by backtracking over longest token matches.

An Aho-Corasick automaton finds the longest vocabulary entry at every byte of a
pre-token.  The encoder takes the longest one and goes on behind it.  Two tokens
may stand side by side only if merging the bytes of both would leave the seam
between them open; a table remembers that for each pair.  If a token doesn't fit
behind the last one, the next shorter entry is tried, and if none does, the last
one is taken back.  A place that was given up is never tried again, because the
tokens up to a place are the same on every path, so the time grows with the
length of the pre-token.  The result is what merging pair by pair gives.

Decoding looks up each id's bytes by its offset in one row of all entries.  The
vocabulary comes from a public tokenizer file and is never trained.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from biblioscope.llm.pretokens import character_classes, split_texts
from biblioscope.llm.words import span_hashes, text_batches

#: Pre-tokens and pairs that a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Token ids decoded at once, unless one document has more.
DECODED_IDS = 1 << 20
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """Entries of a byte-level BPE tokenizer file, with the merges that make them.

    `special` maps strings that are cut out of a text before anything else to
    their ids.  Files with a normalizer, an unknown token or special tokens that
    take white space with them are refused, because the encoder knows none of these.
    """

    def __init__(self, definition: dict) -> None:
        model, added = definition["model"], definition["added_tokens"]
        if model["type"] != "BPE" or definition["normalizer"] or model["unk_token"] or model["dropout"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError("special tokens that depend on their surroundings aren't supported")
        letters = byte_letters()
        self.special = {token["content"].encode(): token["id"] for token in added}
        self.tokens = {bytes(letters[x] for x in token): place for token, place in model["vocab"].items() if token.encode() not in self.special}
        self.merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.append((model["vocab"][left], model["vocab"][right], model["vocab"][left + right]))
        made = {single: -1 for single in (self.tokens.get(bytes([byte])) for byte in range(256))}
        if None in made:
            raise ValueError("the vocabulary lacks single bytes")
        for rank, (left, right, whole) in enumerate(self.merges):
            if whole in made or left not in made or right not in made:
                raise ValueError("merges must make each entry once, from earlier ones")
            made[whole] = rank


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Vocabulary of a tokenizer's JSON file."""
    return Vocabulary(json.loads(spark.read.text(path, wholetext=True).first().value))


class CompatiblePairs(dict):
    """For two tokens, whether their seam stays open when the bytes of both are merged together.

    An answer is worked out when it is first asked for.  `made` is the rank of the
    merge that makes each entry, -1 for single bytes, `parts` are the two entries
    it merges, and `joined` has the rank of each merge by its parts.
    """

    def __init__(self, made: list[int], parts: list[tuple[int, int] | None], joined: dict[tuple[int, int], int]) -> None:
        super().__init__()
        self.made, self.parts, self.joined = made, parts, joined

    def __reduce__(self):
        return CompatiblePairs, (self.made, self.parts, self.joined)

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        answer = self[pair] = self._stays_open(self._edge(pair[0], 1), self._edge(pair[1], 0))
        return answer

    def _edge(self, token: int, side: int) -> list[int]:
        """The pieces that lie at one end of an entry while it is merged, from its byte up to itself."""
        pieces = [token]
        while (parts := self.parts[pieces[-1]]) is not None:
            pieces.append(parts[side])
        return pieces[::-1]

    def _stays_open(self, before: list[int], after: list[int]) -> bool:
        i = j = 0
        while True:
            seam = self.joined.get((before[i], after[j]), NEVER)
            grows_left = self.made[before[i + 1]] if i + 1 < len(before) else NEVER
            grows_right = self.made[after[j + 1]] if j + 1 < len(after) else NEVER
            # Of equal merges the leftmost comes first: the left piece's, then the seam's, then the right piece's.
            if seam < grows_left and seam <= grows_right and seam < NEVER:
                return False
            if grows_left == grows_right == NEVER:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1


class BacktrackingEncoder:
    """Encodes batches of UTF-8 texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        size = max(vocabulary.tokens.values()) + 1
        self.classes = character_classes()
        self.lengths = [0] * size
        self.automaton = ahocorasick.Automaton()
        for token, place in vocabulary.tokens.items():
            self.lengths[place] = len(token)
            self.automaton.add_word(token.decode("latin-1"), place)
        #: The longest other entry that each entry begins with, or -1.
        self.shorter = [-1] * size
        for token, place in vocabulary.tokens.items():
            for end in range(len(token) - 1, 0, -1):
                if (prefix := vocabulary.tokens.get(token[:end])) is not None:
                    self.shorter[place] = prefix
                    break
        self.automaton.make_automaton()
        made, parts, joined = [-1] * size, [None] * size, {}
        for rank, (left, right, whole) in enumerate(vocabulary.merges):
            made[whole], parts[whole], joined[left, right] = rank, (left, right), rank
        self.fits = CompatiblePairs(made, parts, joined)
        self.special = vocabulary.special
        found = b"|".join(regex.escape(token) for token in sorted(self.special, key=len, reverse=True))
        self.cut = regex.compile(b"(" + found + b")") if found else None
        self.remembered: dict[int, bytes] = {}

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        size, lengths, shorter, fits = len(piece), self.lengths, self.shorter, self.fits
        longest = [0] * (size + 1)
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last - lengths[token]] = token  # matches come by their end, so the longest stays; place 0 is at the end
        given_up = bytearray(size + 1)
        path: list[int] = []
        place, token = 0, longest[-1]
        while place < size:
            while token >= 0 and (given_up[place + lengths[token]] or (path and not fits[path[-1], token])):
                token = shorter[token]
            if token >= 0:
                path.append(token)
                place += lengths[token]
                token = longest[place - 1]
            else:
                given_up[place] = 1
                token = path.pop()
                place -= lengths[token]
        return path

    def _encode_plain(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text, special tokens' strings being ordinary text."""
        data, starts, bounds = split_texts(texts, self.classes)
        ends = np.append(starts[1:], len(data))
        keys, where, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw, encoded = data.tobytes(), []
        for key, low, high in zip(keys.tolist(), starts[where].tolist(), ends[where].tolist()):
            ids = self.remembered.get(key)
            if ids is None:
                if len(self.remembered) >= REMEMBERED:
                    self.remembered.clear()
                ids = self.remembered[key] = array("i", self.encode_piece(raw[low:high])).tobytes()
            encoded.append(ids)
        pool = np.frombuffer(b"".join(encoded), np.int32)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids, places = _gather(pool, np.cumsum(counts) - counts, counts, which)
        return np.split(ids, places[bounds[1:-1]])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        if not self.cut or not any(map(self.cut.search, texts)):
            return self._encode_plain(texts)
        parts = [self.cut.split(text) for text in texts]  # plain parts and special tokens take turns
        plain = iter(self._encode_plain([part for row in parts for part in row[::2]]))
        return [np.concatenate([np.array([self.special[part]], np.int32) if i % 2 else next(plain) for i, part in enumerate(row)]) for row in parts]


def _gather(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches `which` of `pool` end to end, and the place of each one's start and of the end."""
    places = np.concatenate([[0], np.cumsum(counts[which])])
    return pool[np.repeat(starts[which] - places[:-1], counts[which]) + np.arange(places[-1])], places


class OffsetDecoder:
    """All entries' bytes in one row, and the offset at which each id's bytes begin."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {place: token for token, place in (vocabulary.tokens | vocabulary.special).items()}
        entries = [tokens.get(place, b"") for place in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = np.cumsum([0, *map(len, entries)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Text of each stretch ``ids[bounds[i]:bounds[i + 1]]``; bytes that are no UTF-8 become U+FFFD."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.offsets) - 1 or (np.diff(self.offsets)[ids] == 0).any()):
            raise ValueError("token id outside the vocabulary")
        text, places = _gather(self.bytes, self.offsets[:-1], np.diff(self.offsets), ids)
        raw, cuts = text.tobytes(), places[bounds].tolist()
        return [raw[low:high].decode("utf-8", "replace") for low, high in zip(cuts, cuts[1:])]


Batches = Iterator[pa.RecordBatch]


def _encoded(batches: Batches, encoder: BacktrackingEncoder, text: str, ids: str) -> Batches:
    for batch, texts in text_batches(batches, text):
        found = encoder.encode(texts)
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield batch.append_column(ids, pa.ListArray.from_arrays(offsets, np.concatenate(found).astype(np.int32)))


def _id_slices(batches: Batches, ids: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of about DECODED_IDS token ids, with the ids and each row's bounds among them; null counts as empty."""
    for whole in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(whole.column(ids)), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < whole.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + DECODED_IDS, "right")))
            batch = whole.slice(low, high - low)
            yield batch, batch.column(ids).flatten().to_numpy(zero_copy_only=False), np.append(0, ends[low:high] - before)
            low = high


def _decoded(batches: Batches, decoder: OffsetDecoder, ids: str, decoded: str) -> Batches:
    for batch, found, bounds in _id_slices(batches, ids):
        yield batch.append_column(decoded, pa.array(decoder.decode(found, bounds), pa.string()))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the column `ids`, an array of token ids.

    Null and empty texts have no ids.  All other columns are kept; one that is
    already named `ids` is replaced.
    """
    kept, encoder = docs.drop(ids), BacktrackingEncoder(vocabulary)
    return kept.mapInArrow(lambda batches: _encoded(batches, encoder, text, ids), _with(kept, ids, T.ArrayType(T.IntegerType())))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`encoded` with the column `decoded`, the text that the token ids stand for.

    A null array decodes to an empty text.  An id outside the vocabulary is an error.
    """
    kept, decoder = encoded.drop(decoded), OffsetDecoder(vocabulary)
    return kept.mapInArrow(lambda batches: _decoded(batches, decoder, ids, decoded), _with(kept, decoded, T.StringType()))


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids (little-endian, 32 bits each) and of the text they decode to.

    Encoding, decoding and hashing pass each batch on within one task, so the ids never leave it.
    """
    encoder, decoder = BacktrackingEncoder(vocabulary), OffsetDecoder(vocabulary)

    def digest(batches: Batches) -> Batches:
        for batch, ids, bounds in _id_slices(_decoded(_encoded(batches, encoder, "text", "ids"), decoder, "ids", "decoded"), "ids"):
            cuts = bounds.tolist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(bounds).astype(np.int64),
                "ids_sha256": [hashlib.sha256(ids[low:high].astype("<u4")).hexdigest() for low, high in zip(cuts, cuts[1:])],
                "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in batch.column("decoded").to_pylist()],
            })

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(digest, T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string").fields]))
