"""Byte-pair encoding of many words at once.

The symbols of all words lie in one flat array.  In each round every word
merges its lowest-ranked pair; the rank of a pair is found by binary search
over the sorted pair keys of the vocabulary.  Words without a mergeable pair
leave the array.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NO_MERGE = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.base = np.int64(max(*vocab.values(), *self.specials.values()) + 1)
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = left * self.base + right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        to_byte = {c: b for b, c in enumerate(letters)}
        self.token_bytes = {i: bytes(to_byte[c] for c in token)
                            for token, i in vocab.items() if token not in self.specials
                            } if not suffix else {}
        self.token_bytes |= {i: token.encode() for token, i in self.specials.items()}
        self.spelled = None

    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, with start and length by token id."""
        if self.spelled is None:
            length = np.zeros(int(self.base), np.int64)
            length[list(self.token_bytes)] = [len(b) for b in self.token_bytes.values()]
            flat = b"".join(self.token_bytes[i] for i in sorted(self.token_bytes))
            self.spelled = np.frombuffer(flat, np.uint8), np.cumsum(length) - length, length
        return self.spelled

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], NO_MERGE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NO_MERGE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(start, append=len(word))
            lowest = np.minimum.reduceat(rank, start)
            live = np.repeat(lowest < NO_MERGE, size)
            if not live.all():
                done.append((word[~live], symbols[~live]))
                symbols, word, rank = symbols[live], word[live], rank[live]
                size, lowest = size[lowest < NO_MERGE], lowest[lowest < NO_MERGE]
            at = np.flatnonzero(rank == np.repeat(lowest, size))
            if len(at) > 1 and (np.diff(at) == 1).any():
                # A run of one repeated symbol: its pairs overlap, so every other one merges.
                first = np.concatenate(([True], np.diff(at) != 1))
                run = at[first][np.cumsum(first) - 1]
                at = at[(at - run) % 2 == 0]
            if not len(at):
                continue
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                paired = i[i + 1 < len(word)]
                paired = paired[word[paired] == word[paired + 1]]
                rank[i] = NO_MERGE
                rank[paired] = self.ranks(symbols[paired], symbols[paired + 1])
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + size]``, one after the other."""
    before = np.cumsum(size) - size
    return flat[np.repeat(start - before, size) + np.arange(size.sum())]


class Encoder:
    """Encodes whole texts and remembers the ids of the pieces it has met.

    Arrow cuts a batch into pieces and numbers the distinct ones, so Python
    and the merge rounds see each distinct piece once.  ``limit`` bounds the
    memory of a worker; a forgotten piece is encoded again.
    """

    #: Texts are encoded in slices of about this many bytes.
    SLICE = 4 << 20

    def __init__(self, path: str, limit: int = 400_000):
        self.table, self.limit = MergeTable(path), limit
        self.forget()

    def forget(self) -> None:
        self.slots: dict = {}
        self.ids = np.empty(0, "<u4")
        self.start = self.size = np.empty(0, np.int64)

    def lookup(self, pieces: list) -> np.ndarray:
        """Positions of ``pieces`` in the store, after encoding the new ones."""
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.slots]
        if new:
            made = [ids for i in range(0, len(new), 20_000)
                    for ids in self.learn(new[i:i + 20_000])]
            size = np.fromiter(map(len, made), np.int64, len(made)) // 4
            self.slots.update(zip(new, range(len(self.size), len(self.size) + len(new))))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(made), "<u4")])
        return np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))

    def plain(self, texts: pa.Array) -> pa.Array:
        """Which texts ``cut`` may handle; the others go through ``cut_one``."""
        raise NotImplementedError

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Store positions of the pieces of all texts, and how many each text has."""
        raise NotImplementedError

    def cut_one(self, text: str) -> list:
        raise NotImplementedError

    def learn(self, pieces: list) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text.
        A null text is empty."""
        texts = pc.fill_null(texts, "")
        bytes_before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        edges = np.flatnonzero(np.diff(bytes_before // self.SLICE)) + 1
        parts = [self._encode(texts[a:b]) for a, b in
                 zip([0, *edges.tolist()], [*edges.tolist(), len(texts)]) if b > a]
        return (np.concatenate([ids for ids, _ in parts] or [np.empty(0, "<u4")]),
                np.concatenate([size for _, size in parts] or [np.empty(0, np.int64)]))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.slots) > self.limit:
            self.forget()
        plain = self.plain(texts)
        slots, pieces = self.cut(texts.filter(plain))
        odd = [self.cut_one(text) for text in texts.filter(pc.invert(plain)).to_pylist()]
        slots = np.concatenate([slots, self.lookup([p for text in odd for p in text])])
        pieces = np.concatenate([pieces, np.fromiter(map(len, odd), np.int64, len(odd))])
        ids = gather(self.ids, self.start[slots], self.size[slots])
        ends = np.concatenate([[0], np.cumsum(self.size[slots])])[np.cumsum(pieces)]
        size = np.diff(ends, prepend=0)
        if odd:  # back into the order of the texts
            mask = plain.to_numpy(zero_copy_only=False)
            at = np.empty(len(texts), np.int64)
            at[np.concatenate([np.flatnonzero(mask), np.flatnonzero(~mask)])] = range(len(texts))
            ids, size = gather(ids, (ends - size)[at], size[at]), size[at]
        return ids, size


def distinct(lists: pa.Array) -> tuple[np.ndarray, list, np.ndarray]:
    """Codes of all list items, the distinct items, and the length of each list."""
    items = lists.flatten().dictionary_encode()
    return (items.indices.to_numpy(zero_copy_only=False), items.dictionary.to_pylist(),
            pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))


class ByteEncoder(Encoder):
    """Byte-level BPE: case and white space are kept, a word carries the space
    before it, and the strings of special tokens become their ids."""

    SPLIT = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                          r"|\s+(?!\S)|\s+")
    #: White space that forms one word across the spaces where ``cut`` cuts.
    RUNS = r"[\s\x0B\x1C-\x1F\x{85}\pZ](  | $)|^ +$|  $"

    def plain(self, texts: pa.Array) -> pa.Array:
        odd = pc.match_substring_regex(texts, self.RUNS)
        for special in self.table.specials:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        return pc.invert(odd)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, words, pieces = distinct(pc.split_pattern(texts, " "))
        slots = self.lookup([" " + word for word in words])[codes]
        first = np.cumsum(pieces) - pieces  # the first piece of a text has no space before it
        slots[first] = self.lookup([words[code] for code in codes[first].tolist()])
        return slots, pieces

    def cut_one(self, text: str) -> list[str]:
        special = next(iter(self.table.specials))
        first, *rest = map(self.SPLIT.findall, text.split(special))
        return first + [piece for part in rest for piece in (special, *part)]

    def learn(self, pieces: list[str]) -> list[bytes]:
        specials = self.table.specials
        split = [[piece] if piece in specials else self.SPLIT.findall(piece) for piece in pieces]
        new = list(set().union(*split) - specials.keys())
        ids = dict(zip(new, self.table.encode([word.encode() for word in new])))
        ids |= {token: i.to_bytes(4, "little") for token, i in specials.items()}
        return [b"".join(map(ids.__getitem__, words)) for words in split]


class WordEncoder(Encoder):
    """BPE with word ends: texts are composed (NFC), lower-cased and split into
    runs of letters, single digits and runs of other signs; white space goes.

    No word spans white space, so texts are first cut there and each distinct
    piece is normalised and split once.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def plain(self, texts: pa.Array) -> pa.Array:
        # Texts that may hold special tokens keep their case until those are found.
        return pc.invert(pc.match_substring(texts, "<|"))

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, words, pieces = distinct(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        return self.lookup(words)[codes], pieces

    def cut_one(self, text: str) -> list[str]:
        return text.split()

    def words(self, piece: str) -> list[str]:
        # Character by character, so a final sigma is lower-cased like any other.
        low = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return self.SPLIT.findall(low)

    def learn(self, pieces: list[str]) -> list[bytes]:
        specials = self.table.specials
        cut = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")
        split = [[word for part in cut.split(piece)
                  for word in ([part] if part in specials else self.words(part))]
                 if "<|" in piece else self.words(piece) for piece in pieces]
        new = list(set().union(*split) - specials.keys())
        ids = dict(zip(new, self.table.encode([word.encode() for word in new])))
        ids |= {token: i.to_bytes(4, "little") for token, i in specials.items()}
        return [b"".join(map(ids.__getitem__, words)) for words in split]
