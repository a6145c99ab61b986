"""A small causal self-attention model over subword ids, in numpy.

A text is a row of blocks of ``BLOCK`` subwords.  Each window is two blocks: the
subwords of the second are predicted, each from all subwords before it in the
window.  Windows overlap by one block, so every subword is scored once and has
at least a block of context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Subwords per block, width of the model and of its hidden layer.
BLOCK, WIDTH, HIDDEN = 16, 16, 32
#: The output first picks a group of subwords, then one of the group.
GROUP = 24
#: Slots for embeddings of the last two and the last three subwords (powers of two).
PAIRS, TRIPLES = 1 << 13, 1 << 15
#: Windows per training step, steps (small samples are gone over more often), and step size.
BATCH, STEPS, RATE = 512, 800, 2.5e-2
#: First step size for further texts, once the weights have been fitted (it falls with the root of the steps made).
FURTHER_RATE = 5e-3
#: Windows that are scored at once, or teach in one step when learning from further texts.
BLOCKS_AT_ONCE = 1024
#: Weights that are moved at once.
MOVED_AT_ONCE = 1 << 14

#: A subword sees the block before its own, those before it in its block, and itself.
_SEEN = np.tril(np.ones((BLOCK, 2 * BLOCK), np.float32), BLOCK)


def lay_out(ids: np.ndarray, lengths: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of inputs, for each window its second block, and the place of each subword to predict.

    ``ids`` holds the texts one after another.  Each text starts with a block
    of ``blank``, and inputs lag one behind what they predict.
    """
    blocks = -(-lengths // BLOCK) + 1
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(ids)) + np.repeat((first + 1) * BLOCK - (np.cumsum(lengths) - lengths), lengths)
    flat = np.full(int(blocks.sum()) * BLOCK + 1, blank, np.int64)
    flat[place + 1] = ids
    flat[(first + 1) * BLOCK] = blank
    starts = np.zeros(len(flat) // BLOCK, bool)
    starts[first] = True
    return flat[:-1].reshape(-1, BLOCK), np.flatnonzero(~starts), place


def _exp(a: np.ndarray) -> None:
    """Exponential in place, up to a factor for each row where single precision would run out of room."""
    if a.max(initial=0) > 40 or a.min(initial=0) < -40:
        a -= a.max(-1, keepdims=True)
    np.exp(a, out=a)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for one matrix ``b``, as a single product instead of one for each window."""
    return (a.reshape(-1, a.shape[-1]) @ b).reshape(*a.shape[:-1], b.shape[-1])


def _sum_rows(at: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The indexes below ``n`` that occur in ``at``, and for each the sum of its rows (given as ``columns``)."""
    number = np.zeros(n, np.int64)
    number[at] = 1
    found = np.flatnonzero(number)
    number[found] = np.arange(len(found))
    at = number.take(at)
    return found, np.stack([np.bincount(at, c) for c in columns], 1, dtype=np.float32, casting="same_kind")


class Adam:
    """Moves weights against their slopes, by running means of the slopes and of their squares."""

    def __init__(self, w: dict[str, np.ndarray]):
        self.w, self.n = w, 0
        self.first, self.square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))

    def step(self, slopes: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]], share: float, rate: float) -> None:
        """Move all weights by ``share`` of the slopes; of embeddings, only rows with a slope are given."""
        self.n += 1
        share, root = np.float32(share), (1 - 0.98 ** self.n) ** 0.5
        rate, least = np.float32(rate * root / (1 - 0.9 ** self.n)), np.float32(1e-8 * root)
        for k, slope in slopes.items():
            rows, g = slope if isinstance(slope, tuple) else (..., slope)
            g = g * share
            # The means were lowered at the end of the last step.
            self.square[k][rows] += np.float32(0.02) * g * g
            self.first[k][rows] += np.float32(0.1) * g
            whole = [a.reshape(-1) for a in (self.first[k], self.square[k], self.w[k])]
            # A part at a time, which stays in the processor's cache.
            for start in range(0, len(whole[0]), MOVED_AT_ONCE):
                first, square, w = (a[start:start + MOVED_AT_ONCE] for a in whole)
                move = np.sqrt(square)
                move += least
                np.divide(first, move, out=move)
                move *= rate
                w -= move
                first *= np.float32(0.9)
                square *= np.float32(0.98)


@dataclass
class AttentionModel:
    """Weights by name; ``size`` subwords, of which the last is the blank that also ends a text.

    Subwords from ``starters`` on (a multiple of ``GROUP``) begin a word or end the text.
    """

    size: int
    starters: int
    w: dict[str, np.ndarray]

    @classmethod
    def new(cls, size: int, starters: int = 0, seed: int = 1) -> AttentionModel:
        rng, groups = np.random.default_rng(seed), -(-size // GROUP)
        shapes = {"one": (size, WIDTH), "two": (PAIRS, WIDTH), "three": (TRIPLES, WIDTH), "query": (WIDTH, WIDTH),
                  "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH), "up": (WIDTH, HIDDEN),
                  "down": (HIDDEN, WIDTH), "group": (WIDTH, groups), "member": (groups, WIDTH, GROUP)}
        w = {k: rng.normal(0, 0.3 if k in ("one", "two", "three") else s[-2] ** -0.5, s) for k, s in shapes.items()}
        w |= {"place": np.zeros((BLOCK, 2 * BLOCK)), "up0": np.zeros(HIDDEN), "group0": np.zeros(groups),
              "member0": np.zeros((groups, GROUP))}
        w["member0"].ravel()[size:] = -30
        return cls(size, starters, {k: v.astype(np.float32) for k, v in w.items()})

    def _embed(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = blocks.ravel()
        last, before = np.r_[flat[:1], flat[:-1]], np.r_[flat[:1], flat[:1], flat[:-2]]
        mixed = flat * 521 + last
        two, three = mixed & (PAIRS - 1), (mixed * 523 + before) & (TRIPLES - 1)
        x = self.w["one"].take(flat, 0)
        x += self.w["two"].take(two, 0)
        x += self.w["three"].take(three, 0)
        return x.reshape(*blocks.shape, WIDTH), two, three

    def _attend(self, x: np.ndarray, hop: int, opening: np.ndarray) -> dict[str, np.ndarray]:
        """Masked attention and the hidden layer for the windows that start at every ``hop``-th block.

        Keeps what training needs.
        """
        w = self.w
        s = {"x": x[1::hop]}
        seen = _times(x, np.hstack([w["key"], w["value"]])).reshape(-1, 2 * WIDTH)
        pairs = sliding_window_view(seen, 2 * BLOCK, 0)[::BLOCK * hop].transpose(0, 2, 1)
        s["key"], s["value"] = pairs[..., :WIDTH], pairs[..., WIDTH:]
        s["query"] = _times(s["x"], w["query"] * np.float32(WIDTH ** -0.5))
        p = s["query"] @ s["key"].transpose(0, 2, 1)
        p += w["place"]
        np.clip(p, -40, 40, out=p)
        np.exp(p, out=p)
        p *= _SEEN
        p[opening, :, :BLOCK] = 0
        s["total"] = _times(p, np.ones((2 * BLOCK, 1), np.float32))
        s["p"], s["mixed"] = p, p @ s["value"]
        s["mixed"] /= s["total"]
        s["h"] = _times(s["mixed"], w["out"])
        s["h"] += s["x"]
        s["up"] = _times(s["h"], w["up"])
        s["up"] += w["up0"]
        np.maximum(s["up"], 0, out=s["up"])
        s["top"] = _times(s["up"], w["down"])
        s["top"] += s["h"]
        return s

    def _log_chance(self, top: np.ndarray, at: np.ndarray, wanted: np.ndarray,
                    slopes: dict | None = None) -> np.ndarray | None:
        """Natural logarithms of two probabilities for each row ``at`` of ``top``: of the wanted subword, and of
        any that begins a word.

        When training, fills in ``slopes`` instead: those of the output weights and of ``top``.
        """
        w, group = self.w, (wanted // GROUP).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(w["member"]))).tolist()
        at, wanted, every = at[order], wanted[order], np.ones(len(at), np.float32)
        rows = top.reshape(-1, WIDTH).take(at, 0)
        member = wanted % GROUP + np.arange(0, len(at) * GROUP, GROUP)
        outer = rows @ w["group"]
        outer += w["group0"]
        _exp(outer)
        sums = np.ones((outer.shape[1], 2), np.float32)
        sums[:self.starters // GROUP, 1] = 0
        total, begins = (outer @ sums).T
        share = np.empty((2, len(at)), np.float32)
        if slopes is not None:
            slopes |= {"member": np.zeros_like(w["member"]), "member0": np.zeros_like(w["member0"])}
            back = np.empty_like(rows)
        for g, (a, b) in enumerate(zip([0, *ends], ends)):
            if a == b:
                continue
            inner = rows[a:b] @ w["member"][g]
            inner += w["member0"][g]
            _exp(inner)
            within, own = inner @ np.ones(GROUP, np.float32), member[a:b] - a * GROUP
            if slopes is None:
                share[0, a:b], share[1, a:b] = outer[a:b, g], inner.ravel().take(own) / within
                continue
            outer[a:b, g] -= total[a:b]
            inner /= within[:, None]
            inner.ravel()[own] -= 1
            slopes["member"][g], slopes["member0"][g] = rows[a:b].T @ inner, every[a:b] @ inner
            np.matmul(inner, w["member"][g].T, out=back[a:b])
        if slopes is not None:
            outer /= total[:, None]
            back += outer @ w["group"].T
            slopes |= {"group": rows.T @ outer, "group0": every @ outer, "top": np.zeros_like(top)}
            slopes["top"].reshape(-1, WIDTH)[at] = back
            return None
        chance = np.empty((2, len(at)), np.float32)
        share[0] = np.maximum(share[0], 1e-37) / total
        chance[0, order] = np.log(share[0]) + np.log(np.maximum(share[1], 1e-37))
        chance[1, order] = np.log(np.maximum(begins, 1e-37) / total)
        return chance

    def _slopes(self, blocks: np.ndarray, hop: int, opening: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the summed loss in every weight, for the windows that start at every ``hop``-th block.

        ``wanted`` holds the subwords to predict in each window, -1 for none.
        """
        w, flat = self.w, lambda a: a.reshape(-1, a.shape[-1])
        x, two, three = self._embed(blocks)
        s = self._attend(x, hop, opening)
        g: dict[str, np.ndarray] = {}
        at = np.flatnonzero(wanted.ravel() >= 0)
        self._log_chance(s["top"], at, wanted.ravel()[at], g)
        top, every = flat(g.pop("top")), np.ones(wanted.size, np.float32)
        up = top @ w["down"].T
        up *= flat(s["up"]) > 0
        h = up @ w["up"].T
        h += top
        g |= {"down": flat(s["up"]).T @ top, "up": flat(s["h"]).T @ up, "up0": every @ up}
        g["out"] = flat(s["mixed"]).T @ h
        mixed = (h @ w["out"].T).reshape(s["mixed"].shape)
        mixed /= s["total"]
        p = mixed @ s["value"].transpose(0, 2, 1)
        p -= _times(mixed * s["mixed"], np.ones((WIDTH, 1), np.float32))
        p *= s["p"]
        g["place"] = p.sum(0)
        query, scale = p @ s["key"], np.float32(WIDTH ** -0.5)
        slope = np.empty((*p.shape[::2], 2 * WIDTH), np.float32)
        np.matmul(p.transpose(0, 2, 1), s["query"], out=slope[..., :WIDTH])
        np.matmul(s["p"].transpose(0, 2, 1), mixed, out=slope[..., WIDTH:])
        seen = np.zeros((*blocks.shape, 2 * WIDTH), np.float32)
        seen[1::hop] = slope[:, BLOCK:]
        seen[:-1:hop] += slope[:, :BLOCK]
        g["key"], g["value"] = np.hsplit(flat(x).T @ flat(seen), 2)
        g["query"] = flat(s["x"]).T @ flat(query) * scale
        h += flat(query) @ (w["query"].T * scale)
        dx = _times(seen, np.vstack([w["key"].T, w["value"].T]))
        dx[1::hop] += h.reshape(s["x"].shape)
        columns = flat(dx).T.astype(float, order="C")
        return g | {"one": _sum_rows(blocks.ravel(), columns, self.size), "two": _sum_rows(two, columns, PAIRS),
                    "three": _sum_rows(three, columns, TRIPLES)}

    def _lay_out(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """What ``lay_out`` returns, and for each block whether it is the first after the blank one of its text."""
        blocks, second, place = lay_out(ids, lengths, self.size - 1)
        opening = np.zeros(len(blocks), bool)
        opening[second[np.diff(second, prepend=-1) > 1]] = True
        return blocks, second, place, opening

    def _wanted(self, blocks: np.ndarray, place: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The subword to predict at each place of the blocks, -1 for none."""
        wanted = np.full(blocks.size, -1, np.int64)
        wanted[place] = ids
        return wanted.reshape(blocks.shape)

    def train(self, ids: np.ndarray, lengths: np.ndarray, seed: int = 1) -> AttentionModel:
        """Fit the weights to texts laid out one after another, by Adam with a falling step."""
        if not len(ids):
            return self
        blocks, second, place, opening = self._lay_out(ids, lengths)
        wanted = self._wanted(blocks, place, ids)
        windows, rng, adam = len(second), np.random.default_rng(seed), Adam(self.w)
        turns = -(-windows // BATCH)
        steps = [rows for _ in range(-(-STEPS // turns)) for rows in np.array_split(rng.permutation(windows), turns)]
        for n, rows in enumerate(steps, 1):
            own = second[rows]
            slopes = self._slopes(blocks[np.stack([own - 1, own], 1).ravel()], 2, opening[own], wanted[own])
            adam.step(slopes, 1 / np.count_nonzero(wanted[own] >= 0), RATE * (1 - 0.95 * n / len(steps)))
        return self

    def train_further(self, ids: np.ndarray, lengths: np.ndarray, adam: Adam) -> None:
        """Go on learning from all windows of further texts with small steps of all weights, which ``adam`` holds."""
        blocks, second, place, opening = self._lay_out(ids, lengths)
        wanted = self._wanted(blocks, place, ids)
        for start in range(0, len(second), BLOCKS_AT_ONCE):
            own = second[start:start + BLOCKS_AT_ONCE]
            part = slice(own[0], own[-1] + 1)
            slopes = self._slopes(blocks[own[0] - 1:own[-1] + 1], 1, opening[part], wanted[part])
            # As a share of a full step, so that a remainder of few windows moves the weights less.
            adam.step(slopes, 1 / (BLOCKS_AT_ONCE * BLOCK), FURTHER_RATE / (1 + adam.n / 50) ** 0.5)

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every subword, given those before it: the natural logarithm of its
        probability, and of the probability that any word begins there (or the text ends)."""
        blocks, second, place, opening = self._lay_out(ids, lengths)
        chance = np.empty((2, len(ids)), np.float32)
        for start in range(0, len(second), BLOCKS_AT_ONCE):
            own = second[start:start + BLOCKS_AT_ONCE]
            x, _, _ = self._embed(blocks[own[0] - 1:own[-1] + 1])
            top = self._attend(x, 1, opening[own[0]:own[-1] + 1])["top"]
            a, b = np.searchsorted(place, [own[0] * BLOCK, (own[-1] + 1) * BLOCK])
            chance[:, a:b] = self._log_chance(top, place[a:b] - own[0] * BLOCK, ids[a:b])
        return chance
