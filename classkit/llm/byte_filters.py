"""Filters over the bytes of texts, and a step of gradient descent, in numpy.

As the input is one byte per place, a filter is a table of one weight per byte and place, and its
response is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from classkit.llm.words import joined


def windows(texts: pa.Array, size: int, step: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in windows of ``size``, the text of each, and how many bytes of it are the text's own.

    Windows begin every ``step`` bytes, by default one after another, and cover every text whole.  The
    last ones of a text are filled up with line feeds.
    """
    data, ends = joined(texts)
    starts, step = np.r_[0, ends[:-1]], step or size
    counts = np.maximum(-(-(ends - starts - (size - step)) // step), 1)
    text = np.repeat(np.arange(len(ends)), counts)
    begin = starts[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    own = np.minimum(ends[text] - begin, size)
    at = begin[:, None] + np.arange(size)
    return np.where(np.arange(size) < own[:, None], data[np.minimum(at, len(data) - 1)], np.uint8(0x0A)), text, own


@dataclass
class ByteFilters:
    """``tables[w][place, byte, filter]`` for each width."""

    tables: list[np.ndarray]

    @classmethod
    def random(cls, rng: np.random.Generator, widths: tuple[int, ...], filters: int) -> ByteFilters:
        return cls([rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in widths])

    def responses(self, x: np.ndarray):
        """Per width, the response of each filter at each place of each window."""
        for table in self.tables:
            n = x.shape[1] - len(table) + 1
            response = table[0].take(x[:, :n], axis=0)
            for place in range(1, len(table)):
                response += table[place].take(x[:, place:place + n], axis=0)
            yield response

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each window, 0 at least."""
        return np.maximum(np.concatenate([r.max(axis=1) for r in self.responses(x)], axis=1), 0)

    def pooled_at(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest responses, and per width their places."""
        largest, places = [], []
        for response in self.responses(x):
            places.append(response.argmax(axis=1))
            largest.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(largest, axis=1), 0), places

    def slopes(self, x: np.ndarray, places: list[np.ndarray], back: np.ndarray) -> list[np.ndarray]:
        """How the error changes with each table entry, from how it changes with each pooled response."""
        out, first = [], 0
        for table, at in zip(self.tables, places):
            slope, filters = np.zeros_like(table), np.arange(table.shape[2])
            for place in range(len(table)):
                np.add.at(slope[place], (np.take_along_axis(x, at + place, axis=1), filters), back[:, first:first + len(filters)])
            out.append(slope)
            first += len(filters)
        return out


def batches(rng: np.random.Generator, rows: int, size: int, steps: int) -> Iterator[np.ndarray]:
    """``steps`` batches of row numbers that take each row once before any comes again."""
    left = np.zeros(0, np.int64)
    for _ in range(steps):
        if not len(left):
            left = rng.permutation(rows)
        yield left[:size]
        left = left[size:]


class Adam:
    """Gradient descent with a step size per value, on arrays that it changes in place."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self._values, self._rate, self._step = values, rate, 0
        self._means, self._squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, slopes: list[np.ndarray]) -> None:
        self._step += 1
        for v, m, s, g in zip(self._values, self._means, self._squares, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= self._rate * (m / (1 - 0.9**self._step)) / (np.sqrt(s / (1 - 0.999**self._step)) + 1e-8)
