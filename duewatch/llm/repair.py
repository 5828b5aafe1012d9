"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, 2000).

Frequent symbol pairs are replaced by new symbols until none remain. Each iteration replaces many
pairs at once; when two occurrences overlap, the more frequent pair takes priority.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from duewatch.llm.batches import concat_ranges, sizes_to_offsets, sort_with_indices

# Tombstone for a symbol that has been merged into the previous one.
_MERGED = -1


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``terminals`` are ids; the rest refer to rules.

    Rule ``r`` is symbol ``terminals + r``. It produces the two symbols ``rules[r]``, which expand
    to ``rule_lengths[r]`` ids.
    """

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids from ``start`` to ``stop``, skipping rules outside that range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])
        offsets = sizes_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        is_full_range = (start, stop) == (0, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.int32)
        symbols = self.sequence
        offsets = offsets[:-1] - start
        while len(symbols) and len(ids):
            if not is_full_range:
                in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            leaves = np.flatnonzero(symbols < self.terminals)
            ids[offsets[leaves]] = symbols[leaves]
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminals] - self.terminals, axis=0
            ).T
            offsets = offsets[nonterminals]
            symbols = np.append(left, right)
            offsets = np.append(offsets, offsets + lengths[left])
        return ids


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Compress ``ids`` into a grammar. A pair needs ``min_count`` occurrences to become a rule.

    Storing a rule costs about three symbols, so pairs rarer than the default save no space.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    sequence = np.array(ids, np.int32)
    terminals = int(sequence.max(initial=0)) + 1
    lengths = np.ones(terminals, np.int64)
    rules = [np.empty((0, 2), np.int32)]
    # Symbols stay in place in a doubly linked list, so an iteration touches only pairs it counts.
    next_pos, prev_pos = (
        np.arange(step, len(sequence) + 1 + step, dtype=np.int32) for step in (1, -1)
    )
    # A rare pair never becomes frequent, so only positions of frequent or new pairs are recounted.
    is_active = np.ones(len(sequence), bool)
    while True:
        # The last symbol cannot start a pair.
        positions = np.flatnonzero(is_active[: prev_pos[-1]])
        lefts = sequence.take(positions)
        rights = sequence.take(next_pos.take(positions))
        indices, codes, pairs, counts = _find_frequent_pairs(
            lefts, rights, len(lengths), min_count
        )
        if not len(indices):
            top_level = sequence[sequence != _MERGED]
            return Grammar(
                terminals, np.concatenate(rules), lengths[terminals:], top_level
            )
        positions = positions.take(indices)

        # Break ties by hash so that a long repeat shrinks along its entire length.
        priorities = counts << 32 | np.arange(len(counts)) * 0x9E3779B1 % 2**32
        overlaps = next_pos.take(positions[:-1]) == positions[1:]
        candidates = np.flatnonzero(_resolve_overlaps(overlaps, priorities.take(codes)))
        codes = codes.take(candidates)

        # Defer pairs that overlaps push below min_count, unless that would defer most candidates.
        candidate_counts = np.bincount(codes, minlength=len(counts))
        is_rule = candidate_counts >= min_count
        if 2 * candidate_counts[is_rule].sum() < len(candidates):
            is_rule = candidate_counts >= np.median(candidate_counts.take(codes))
        selected = np.flatnonzero(is_rule.take(codes))

        replaced = positions.take(candidates.take(selected))
        new_rules = pairs[is_rule]
        sequence[replaced] = (len(lengths) - 1 + np.cumsum(is_rule)).take(
            codes.take(selected)
        )
        rules.append(new_rules)
        lengths = np.append(
            lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]
        )

        merged = next_pos.take(replaced).astype(np.intp)
        successors = next_pos.take(merged)
        sequence[merged], next_pos[replaced], prev_pos[successors] = (
            _MERGED,
            successors,
            replaced,
        )
        is_active[:] = False
        is_active[positions] = is_active[prev_pos.take(replaced)] = True
        is_active[merged] = False


def _find_frequent_pairs(
    lefts: np.ndarray, rights: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and codes of frequent pair occurrences, and each code's pair and count."""
    pair_keys, order = sort_with_indices(lefts * np.int64(num_symbols) + rights)
    # Once sorted, a pair is frequent if the same key appears min_count - 1 positions later.
    is_frequent = pair_keys[: 1 - min_count] == pair_keys[min_count - 1 :]
    starts, stops = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    counts = stops - starts + min_count - 1
    codes = np.full(len(pair_keys), -1, np.int32)
    distinct_codes = np.arange(len(counts), dtype=np.int32)
    codes[order.take(concat_ranges(starts, counts))] = np.repeat(distinct_codes, counts)
    indices = np.flatnonzero(codes >= 0)
    pairs = np.column_stack(np.divmod(pair_keys[starts], num_symbols)).astype(np.int32)
    return indices, codes.take(indices), pairs, counts


def _resolve_overlaps(overlaps: np.ndarray, priorities: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping occurrences, dropping any that overlap a higher priority.

    ``overlaps[i]`` is true if occurrence ``i`` shares a symbol with occurrence ``i + 1``.
    """
    keep_mask = np.ones(len(priorities), bool)
    keep_mask[:-1] &= ~overlaps | (priorities[:-1] >= priorities[1:])
    keep_mask[1:] &= ~overlaps | (priorities[1:] >= priorities[:-1])
    # In a run of identical symbols a pair overlaps itself, so drop every second occurrence.
    tied = np.flatnonzero(overlaps & (priorities[:-1] == priorities[1:])) + 1
    first_tied = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    keep_mask[tied[(tied - first_tied) % 2 == 0]] = False
    return keep_mask
