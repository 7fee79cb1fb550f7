"""Quality rules: counts of words, lines and signs, then compression bands.

Repetitive text compresses far better than prose, and encoded or random text
far worse.  How well prose compresses depends on its length, so each length has
a band of its own, for whole documents and for fixed chunks of them.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cinerank.llm.texts import id_and_text, map_columns

#: From so many bytes on: least and greatest ratio of plain to compressed size.
BANDS = [(16384, 1.6, 3.6), (4096, 1.5, 3.2), (1024, 1.35, 2.8), (256, 1.1, 2.3), (0, 0.0, 9.0)]
CHUNK = 4096
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5


def in_band(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    low, high = next((low, high) for size, low, high in BANDS if len(data) >= size)
    return not data or low <= len(data) / len(compressor.compress(data)) <= high


def compresses_like_prose(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the whole text lies in its band and chunks with three quarters of
    its bytes do so too, each in the band for its length."""
    if not in_band(data, compressor):
        return False
    if len(data) <= CHUNK:
        return True
    chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
    return 4 * sum(len(chunk) for chunk in chunks if not in_band(chunk, compressor)) <= len(data)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window which the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()  # of bytes: at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeat, failed,
            not failed and compresses_like_prose(data, compressor))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words``; ``base_failed`` for fewer than ten words
    or over a fifth of them repeated; ``kept`` for the rest within the
    compression bands.  A null or empty text has no words and is not kept.
    """
    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        compressor = zstandard.ZstdCompressor(level=3)
        return [doc_id, *zip(*(measure(t.as_py(), compressor) for t in text))]

    return map_columns(id_and_text(docs), columns, {
        "doc_id": "long", "n_words": "long", "word_chars": "long", "n_symbols": "long",
        "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean",
        "kept": "boolean"})
