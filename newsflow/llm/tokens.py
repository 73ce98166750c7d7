"""Token ids of whole texts, encoded piece by piece with a bounded memory of known pieces.

A byte-level BPE tokenizer never joins a character with white space that follows it, nor
a letter with the stop or comma behind it. A text can be cut there and each piece encoded
alone: the ids are those of the whole text. Cutting, hashing and looking up pieces are
whole-array operations over many texts at once; only pieces not met before are encoded.
A piece is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np

from newsflow.llm.words import mix

# Bounds of a process's memory: known pieces, and ids kept for them (about 100 MB).
KNOWN_PIECES = 2_000_000
KNOWN_IDS = 12_000_000
# Bytes of text handled at once.
SLICE_BYTES = 1 << 21

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE, _LETTER, _STOP, _RARE_SPACE = (np.zeros(256, bool) for _ in range(4))
_SPACE[list(b"\t\n\v\f\r ")] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,!?;:")] = True
# First bytes of the characters among which the rarer kinds of white space are.
_RARE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_BYTE = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_starts(raw: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes at which a text can be cut without changing its ids."""
    if not len(raw):
        return np.empty(0, np.int64)
    space = _SPACE[raw]
    cut = np.zeros(len(raw), bool)
    cut[0] = True
    cut[1:] = (space[1:] & ~space[:-1]) | (_STOP[raw[1:]] & _LETTER[raw[:-1]])
    # Behind what may be another kind of white space, leave the text whole.
    cut[2:] &= ~(space[2:] & _RARE_SPACE[raw[:-2]])
    cut[3:] &= ~(space[3:] & _RARE_SPACE[raw[:-3]])
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes pieces and remembers their ids.

    Pieces of Latin letters are merged by the faster of two libraries, from the ranks that
    the tokenizer's own file gives; all others go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in w): i for w, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if w not in self._special}
        self._latin = tiktoken.Encoding("latin", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._powers = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._at = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_piece(self, piece: str) -> list[int]:
        if max(piece) < "ɐ" and not any(s in piece for s in self._special):
            return self._latin.encode_ordinary(piece)
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _hashes(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if (longest := int(lengths.max())) > len(self._powers):
            steps = np.full(2 * longest, _BASE, np.uint64)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
        place = np.arange(len(raw)) - np.repeat(starts, lengths)
        return mix(np.add.reduceat(_BYTE[raw] * self._powers[place], starts) + lengths.astype(np.uint64))

    def encode(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of ``raw``: where its ids begin in ``known_ids`` and how many there are."""
        lengths = np.diff(starts, append=len(raw))
        hashes, first, place = np.unique(self._hashes(raw, starts, lengths), return_index=True, return_inverse=True)
        if len(self._keys) + len(hashes) > KNOWN_PIECES or len(self._ids) > KNOWN_IDS:
            self._forget()
        at = np.searchsorted(self._keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == hashes[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            data = raw.tobytes()
            ids = [self._encode_piece(data[s : s + n].decode("utf-8", "surrogatepass")) for s, n in zip(starts[first[new]].tolist(), lengths[first[new]].tolist())]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            before = len(self._ids) + np.cumsum(count) - count
            self._ids = np.concatenate([self._ids, np.fromiter((x for own in ids for x in own), np.uint32, int(count.sum()))])
            self._keys, self._at, self._count = (np.insert(old, at[new], more) for old, more in ((self._keys, hashes[new]), (self._at, before), (self._count, count)))
            at = np.searchsorted(self._keys, hashes)
        return self._at[at][place], self._count[at][place]

    @property
    def known_ids(self) -> np.ndarray:
        return self._ids


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """This Python process's encoder for a tokenizer file."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about SLICE_BYTES together, or one longer text alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _encoded(texts: list[str | None], tokenizer_file: str) -> Iterator[tuple[PieceEncoder, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: the encoder, where each piece's ids are, their number, and each text's first piece."""
    enc = encoder(tokenizer_file)
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    for a, b in _slices(data):
        raw = np.frombuffer(b"".join(data[a:b]), np.uint8)
        ends = np.cumsum([len(x) for x in data[a:b]])
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        if len(raw):
            starts = np.union1d(piece_starts(raw), begins[begins < len(raw)])
            at, count = enc.encode(raw, starts)
        else:
            starts = at = count = np.empty(0, np.int64)
        yield enc, at, count, np.searchsorted(starts, np.concatenate([begins, [len(raw)]]))


def token_ids(texts: list[str | None], tokenizer_file: str) -> Iterator[np.ndarray]:
    """Ids of each text, as the tokenizer gives them without added special tokens."""
    for enc, at, count, first in _encoded(texts, tokenizer_file):
        total = np.concatenate([[0], np.cumsum(count)])
        flat = enc.known_ids[np.repeat(at - total[:-1], count) + np.arange(total[-1])]
        for i in range(len(first) - 1):
            yield flat[total[first[i]] : total[first[i + 1]]]


def token_counts(texts: list[str | None], tokenizer_file: str) -> np.ndarray:
    """Number of ids of each text."""
    out = [np.diff(np.concatenate([[0], np.cumsum(count)])[first]) for _, _, count, first in _encoded(texts, tokenizer_file)]
    return np.concatenate(out) if out else np.empty(0, np.int64)
