"""Words of whole text columns, split and numbered in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each byte in lower case (A-Z only), and every ASCII character that is no letter as a space.
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


def numbered_words(texts: pa.Array, latin: bool = False) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """The words of each text (null: none), as text numbers, word numbers and the distinct words.

    A word is a run of ASCII letters, in lower case, and of other characters beyond
    ASCII; with ``latin``, only those from U+00C0 to U+00FF. Both arrays of numbers
    have an entry per occurrence, in text order. The distinct words may hold an
    empty one that never occurs.
    """
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty(0, np.int64), np.empty(0, np.int64), pa.array([], pa.string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if edges[-1] > edges[0] else np.empty(0, np.uint8)
    clean = _LOWER[raw]
    if latin:  # U+00C0 to U+00FF are the characters whose first byte is C3
        lead = raw == 0xC3
        lead[1:] |= lead[:-1]
        clean[(raw > 127) & ~lead] = 32
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((edges - edges[0]).astype(np.int32)), pa.py_buffer(clean))
    lists = pc.split_pattern(plain, " ")
    coded = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists)))
    word = np.asarray(coded.indices).astype(np.int64)
    blank = pc.index(coded.dictionary, "").as_py()
    used = word != blank
    return text[used], word[used], coded.dictionary
