"""Where words lie in the UTF-8 bytes of many texts; only ASCII white space ends a word."""

from __future__ import annotations

import numpy as np

IS_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends (exclusive).  ``data`` ends with white space."""
    white = IS_WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    if len(data) and not white[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def characters_before(data: np.ndarray) -> np.ndarray:
    """Number of characters that begin before each byte, and before the end."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
