"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000)."""

from typing import NamedTuple

import numpy as np

from siftline.llm.buffers import mix64

# Storing a rule costs about four symbols, so replacing rarer pairs saves no space.
_MIN_PAIR_FREQUENCY = 5
_INITIAL_BATCH_SIZE = 512
_MIN_SAVING = 0.02
_SLOT_BITS = 18


class Grammar(NamedTuple):
    """A compressed symbol sequence and the rules needed to expand it.

    A symbol `s` below `len(terminals)` maps to the token id `terminals[s]`. Higher symbols are
    nonterminals, the n-th of which expands to `left[n]` and `right[n]`. `lengths` holds each
    symbol's expanded length in tokens.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only symbols that overlap the range."""
        lengths = self.lengths.astype(np.int64)
        ends = np.cumsum(lengths.take(self.symbols))
        overlapping = slice(
            np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        )
        symbols = self.symbols[overlapping]
        offsets = ends[overlapping] - lengths.take(symbols) - start
        token_ids = np.empty(stop - start, "<u4")
        while len(symbols):
            in_range = (offsets < len(token_ids)) & (
                offsets + lengths.take(symbols) > 0
            )
            is_terminal = symbols < len(self.terminals)
            resolved = np.flatnonzero(in_range & is_terminal)
            token_ids[offsets.take(resolved)] = self.terminals.take(
                symbols.take(resolved)
            )
            pending = np.flatnonzero(in_range & ~is_terminal)
            rules = symbols.take(pending) - len(self.terminals)
            offsets = offsets.take(pending)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with nonterminals until the savings become too small.

    Each pass replaces a batch of the most frequent pairs instead of a single pair, so about a dozen
    vectorised passes do the work of thousands of steps. Symbols are 16-bit unless there are too
    many distinct token ids.
    """
    is_used = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_used).astype("<u4")
    symbol_dtype, pair_dtype = (
        ("<u2", "<u4") if len(terminals) < 3 << 14 else ("<u4", "<u8")
    )
    symbols = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(token_ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), "<u4")
    batch_size = _INITIAL_BATCH_SIZE
    should_continue = True
    while len(symbols) > 1 and should_continue:
        pairs = np.ndarray(
            len(symbols) - 1, pair_dtype, symbols, strides=symbols.strides
        ).copy()
        n_free_symbols = np.iinfo(symbol_dtype).max - len(lengths)
        top_pairs = _find_most_frequent_pairs(pairs, min(batch_size, n_free_symbols))
        if not len(top_pairs):
            break
        positions, ranks = _find_non_overlapping_occurrences(pairs, top_pairs)
        is_rule = np.bincount(ranks, minlength=len(top_pairs)) > 0
        symbols[positions] = (len(lengths) - 1 + np.cumsum(is_rule)).take(ranks)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        should_continue = len(top_pairs) == batch_size or len(
            positions
        ) >= _MIN_SAVING * len(symbols)
        symbols = symbols.compress(keep_mask)
        new_rules = top_pairs[is_rule].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1, dtype="<u4")])
        batch_size *= 4
    return Grammar(terminals, rules[:, 0], rules[:, 1], lengths, symbols)


def _find_most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the most frequent pairs, ordered by descending `floor(log2(count))`, then by hash.

    With a more regular order, each pair in a long repeated phrase would be suppressed by an
    overlapping neighbour with higher priority.
    """
    values, counts = np.unique(pairs, return_counts=True)
    eligible = np.flatnonzero(counts >= _MIN_PAIR_FREQUENCY)
    values = values[eligible]
    counts = counts[eligible]
    hashes = mix64(values.astype(np.uint64))
    selected = np.lexsort([hashes, -counts])[:limit]
    return values[
        selected[np.lexsort([hashes[selected], -np.log2(counts[selected]).astype(int)])]
    ]


def _find_non_overlapping_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank in `top_pairs` of each non-overlapping occurrence.

    When two occurrences overlap, the pair listed first takes priority, with ties going to the even
    position. A pair whose hash slot collides with an earlier pair's is deferred to the next pass.
    """
    pair_bits = 8 * pairs.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        hashes = values * (0x9E3779B97F4A7C15 >> (64 - pair_bits))
        return (hashes >> (pair_bits - _SLOT_BITS)).astype(np.intp)

    rank_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    rank_by_slot[hash_to_slots(top_pairs[::-1])] = np.arange(len(top_pairs))[::-1]
    ranks = rank_by_slot.take(hash_to_slots(pairs))
    priority = 2 * (len(top_pairs) - ranks)
    priority[::2] += 1
    priority *= top_pairs.take(ranks) == pairs
    padded = np.pad(priority, 1)
    positions = np.flatnonzero((priority > padded[:-2]) & (priority > padded[2:]))
    return positions, ranks.take(positions)
