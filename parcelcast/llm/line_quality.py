"""Line-first quality rules.

Every line is judged by three rules: punctuation (too much of it is marks and
symbols), navigation (a row of short entries between separators) and boilerplate
(stock phrases of web sites).  Failing lines are removed.  A document goes if too
much of it was removed, or if it is too short or too repetitive as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import PUNCTUATION, WHITE_SPACE, Block, byte_set, mix, struct, text_function, windows

#: A line fails if more than this share of its characters in words is ASCII punctuation.
MAX_PUNCTUATION = 0.2
#: Separators of navigation entries; a line with three or more fails if it has one for every four words.
SEPARATORS = "|>"
#: A line that holds one of these, in any letter case, fails.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "enable javascript", "privacy policy",
    "share on facebook", "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
)
#: A document fails if more than this share of its characters in words was in failing lines.
MAX_LOST = 0.4
MIN_WORDS = 50

_NEWLINE = byte_set("\n")
_SYMBOLS = byte_set("#*$%&|<>")
_CONTINUED = byte_set(bytes(range(0x80, 0xC0)))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeated_words(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Words per text inside a 3-word window that the text has twice or more."""
    grams, at = windows(words, owner, 3)
    again = at[pd.Series(mix(grams + mix(owner[at] + 1))).duplicated(keep=False).to_numpy()]
    inside = np.zeros(len(words), dtype=bool)
    for i in range(3):
        inside[again + i] = True
    return np.bincount(owner[inside], minlength=n)


def _judge(texts: pa.Array) -> pa.Array:
    block = Block(texts)
    data, n = block.bytes, block.n
    start, end, owner = block.spans(WHITE_SPACE)
    in_word = ~WHITE_SPACE[data] & ~_CONTINUED[data]
    repeated = _repeated_words(block.hashes(start, end), owner, n)

    a, b, text = block.spans(_NEWLINE)
    count = lambda flags: (lambda total: total[b] - total[a])(_sums(flags))
    chars = count(in_word)
    starts = np.zeros(len(data), dtype=bool)
    starts[start] = True
    words = count(starts)
    a_, b_, text_ = a[words > 0], b[words > 0], text[words > 0]
    same = pd.Series(mix(block.hashes(a_, b_) + mix(text_ + 1))).duplicated().to_numpy()

    marks = count(byte_set(SEPARATORS)[data])
    punctuation = count(PUNCTUATION[data]) > MAX_PUNCTUATION * chars
    navigation = (marks >= 3) & (4 * marks >= words)
    boilerplate = np.zeros(len(a), dtype=bool)
    lower = data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = lower.find(phrase.encode())
        while at >= 0:
            line = int(np.searchsorted(a, at, side="right")) - 1
            boilerplate[line] |= at + len(phrase) <= b[line]
            at = lower.find(phrase.encode(), at + 1)
    bad = (punctuation | navigation | boilerplate) & (words > 0)

    # Remove failing lines with their line ends.
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[a[bad]] += 1
    stop = np.minimum(b[bad] + 1, block.offsets[text[bad] + 1])
    np.add.at(change, stop, -1)
    keep = np.cumsum(change[: len(data)], dtype=np.int8) == 0
    offsets = _sums(keep)[block.offsets]
    clean = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])]).cast(pa.string())
    lost = np.bincount(text[bad], weights=chars[bad], minlength=n).astype(np.int64)
    return struct(
        n_words=np.bincount(owner, minlength=n), word_chars=block.per_text(in_word), n_symbols=block.per_text(_SYMBOLS[data]),
        n_dup_lines=np.bincount(text_[same], minlength=n), n_repeat_words=repeated, n_bad_lines=np.bincount(text[bad], minlength=n),
        lost_chars=lost, clean_text=clean)


_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bad_lines long, "
    "lost_chars long, clean_text string")


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a column `lines`, a struct of

    - n_words, word_chars (characters in words), n_symbols (of #*$%&|<>),
      n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
      (words in a 3-word window that occurs again)
    - n_bad_lines, lost_chars and clean_text: failing lines, their characters
      in words, and the text without them
    - base_failed (under 50 words, or more than half repeated) and kept.

    Words are runs without ASCII white space.  A NULL text counts as empty, so
    it isn't kept.  An existing column `lines` is replaced; rows stay as they are.
    """
    found = F.col("lines")
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    return docs.withColumn("lines", text_function(_judge, _FIELDS)(text_col)).withColumn(
        "lines", found.withField("base_failed", failed).withField(
            "kept", ~failed & (found["lost_chars"] <= MAX_LOST * found["word_chars"])))
