"""Byte-level BPE: ids of a text, and exact token counts at every prefix of it.

The vocabulary comes from a ``tokenizers`` JSON file.  Where that library would
give the same ids, the faster ``tiktoken`` does the merging.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTRACTIONS = frozenset(["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"])
# Characters that every Unicode version since 6.0 puts in the same class.  Libraries may split texts with others
# differently, so those are left to the tokenizer itself.
UNSURE = re.compile("[^\x00-ԯ‐-‧€ぁ-ゖァ-ヺ一-龥가-힣]")
CACHED_PIECES = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteBpe:
    """One vocabulary, loaded in the process that uses it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [token["content"] for token in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        letters = _byte_alphabet()
        self.letter_of = {byte: letter for letter, byte in letters.items()}
        self.vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if token not in self.specials}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.vocab,
                                       special_tokens={}) if self._merges_follow_ids(spec) else None

    @staticmethod
    def _merges_follow_ids(spec: dict) -> bool:
        """Whether merges are listed in the order of their results' ids, which is all tiktoken knows of them."""
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"])
        ids = [spec["model"]["vocab"]["".join(pair)] for pair in pairs]
        return all(a < b for a, b in zip(ids, ids[1:]))

    def ids(self, text: str) -> list[int]:
        """Token ids without added special tokens; special strings in the text become their own token."""
        if self._fast is None or UNSURE.search(text) or self.special.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PrefixCounts:
    """Exact token counts at every prefix of a text, by dynamic programming.

    The encoding of a prefix is the encoding of a shorter prefix plus one last
    token, and exactly one token fits: the one that, next to the shorter
    prefix's last token, merging would leave alone.  So each position takes its
    count from an earlier one.  Merges never cross the pieces a text is split
    into, so the programme runs once per distinct piece.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.longest = max(map(len, bpe.vocab))
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self._done = (b"", [0], [-1], [0])

    def _fit(self, last: int, left: bytes, token: int, right: bytes) -> bool:
        """Whether merging left + right gives just these two tokens (``last`` < 0: right alone, one token)."""
        key = (last, token)
        known = self.fits.get(key)
        if known is None:
            word = "".join(map(self.bpe.letter_of.__getitem__, left + right))
            want = [token] if last < 0 else [last, token]
            known = self.fits[key] = [t.id for t in self.bpe.tokenizer.model.tokenize(word)] == want
        return known

    def _programme(self, data: bytes) -> list[int]:
        """Token count of data[:i] for each i from 0.

        Goes on from where ``data`` first differs from the previous call's.
        """
        vocab, longest, fits = self.bpe.vocab.get, self.longest, self.fits.get
        previous, counts, last, start = self._done
        same = 0
        for a, b in zip(previous, data):
            if a != b:
                break
            same += 1
        counts, last, start = counts[:same + 1], last[:same + 1], start[:same + 1]
        self._done = (data, counts, last, start)
        for end in range(same + 1, len(data) + 1):
            for begin in range(max(0, end - longest), end):
                right = data[begin:end]
                token = vocab(right)
                if token is None:
                    continue
                before = last[begin]
                fit = fits((before, token))
                if fit is None:
                    fit = self._fit(before, data[start[begin]:begin], token, right)
                if fit:
                    counts.append(counts[begin] + 1)
                    last.append(token)
                    start.append(begin)
                    break
            else:
                raise ValueError("the vocabulary lacks a token for a byte")
        return counts

    def _piece(self, piece: str) -> bytes:
        """Counts at each character's end within a piece, as little-endian 32-bit integers."""
        data = piece.encode("utf-8", "replace")
        if piece in CONTRACTIONS:  # its prefixes split differently
            counts = [self._programme(b"'")[-1] + (self._programme(data[1:i])[-1] if i > 1 else 0)
                      for i in range(1, len(data))] + [self._programme(data)[-1]]
        else:
            by_byte = self._programme(data)
            counts = by_byte[1:] if len(data) == len(piece) else [
                by_byte[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        found = self.pieces[piece] = np.array(counts, dtype="<i4").tobytes()
        return found

    def _split(self, text: str) -> list[str]:
        if UNSURE.search(text):
            return [text[a:b] for _, (a, b) in self.bpe.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.split.findall(text)

    def batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The counts of each text.  Pieces new to the batch are worked out in order, so neighbours share their start."""
        split = [None if self.bpe.special.search(text) else self._split(text) for text in texts]
        known = self.pieces
        for piece in sorted(set().union(*filter(None, split)).difference(known)):
            self._piece(piece)
        for text, pieces in zip(texts, split):
            yield self(text) if pieces is None else self._plain(text, pieces)

    def _plain(self, text: str, pieces: list[str] | None = None) -> np.ndarray:
        """Counts at each character's end of a text without special strings."""
        pieces = self._split(text) if pieces is None else pieces
        if not pieces:
            return np.zeros(0, dtype=np.int32)
        known = self.pieces
        inside = [known.get(piece) or self._piece(piece) for piece in pieces]
        sizes = np.fromiter(map(len, inside), dtype=np.int64, count=len(inside)) // 4
        counts = np.frombuffer(b"".join(inside), dtype="<i4").astype(np.int32)
        ends = np.cumsum(sizes)
        totals = np.cumsum(counts[ends - 1], dtype=np.int64)
        counts += np.repeat(totals - counts[ends - 1], sizes).astype(np.int32)
        if _SPACE_RUN.search(text):
            # A prefix that ends inside a run of white space has that run as one piece, though the text splits it.
            for i in range(1, len(pieces)):
                if pieces[i][0].isspace() and pieces[i - 1].isspace():
                    before = int(totals[i - 2]) if i > 1 else 0
                    run = (pieces[i - 1] + pieces[i][0]).encode()
                    counts[ends[i - 1]] = before + self._programme(run)[-1]
        return counts

    def __call__(self, text: str) -> np.ndarray:
        """Token count of text[:i + 1] for each i."""
        found = self.bpe.special.search(text)
        if not found:
            return self._plain(text)
        parts, at, done = [], 0, 0
        while found:
            # Up to its last character a special string is ordinary text, then the whole becomes one token.
            parts.append(done + self._plain(text[at:found.end() - 1]))
            ahead = self._plain(text[at:found.start()])
            done += (int(ahead[-1]) if len(ahead) else 0) + 1
            parts.append(np.array([done], dtype=np.int32))
            at = found.end()
            found = self.bpe.special.search(text, at)
        return np.concatenate([*parts, done + self._plain(text[at:])]).astype(np.int32)


_SPACE_RUN = re.compile(r"\s\s")
