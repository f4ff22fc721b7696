"""Byte-pair encoding as a left-to-right transducer (Berglund and van der Merwe, 2023), and incremental decoding."""

import codecs
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from hazemill.llm.batches import counts_to_group_indices

# Window size as a multiple of the lookahead, large enough that little input has to be reprocessed.
LOOKAHEADS_PER_WINDOW = 16


class MergeTransducer:
    """Encodes symbol streams into tokens, buffering at most `window` symbols per stream.

    Unread input can change earlier tokens only through a chain of merges of increasing rank,
    each extending one more token to the left. `lookahead` is the length of the longest such
    chain, so a token that ends at least that far before the end of the window is final.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        n_ids: int,
        lookaheads: int = LOOKAHEADS_PER_WINDOW,
    ):
        """`merges` are (left, right, merged) ids below `n_ids`, in priority order; tokens must be defined before use."""
        lengths = [1] * n_ids
        chain_lengths = [0] * n_ids
        seen_ids = set()
        for left, right, merged in merges:
            if merged in seen_ids:
                raise ValueError(
                    f"token {merged} is made after it is first used, so no lookahead is sufficient"
                )
            seen_ids |= {left, right, merged}
            lengths[merged] = lengths[left] + lengths[right]
            chain_lengths[left] = chain_lengths[merged] = max(
                chain_lengths[left], chain_lengths[right] + lengths[left]
            )
        self.lookahead = max(chain_lengths)
        self.window = lookaheads * self.lookahead + max(lengths)
        left_ids, right_ids, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._lengths = np.array(lengths)

    def steps(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Encode the streams `symbols[start:end]` as a batch, one window per stream at each step.

        Each step yields a two-row array: stream indices, then the newly finalised tokens in order.
        """
        positions = starts.copy()
        while len(active_streams := np.flatnonzero(positions < ends)):
            n_remaining = ends[active_streams] - positions[active_streams]
            window_ids, offsets = counts_to_group_indices(
                np.minimum(n_remaining, self.window)
            )
            tokens, token_starts = self._merge(
                symbols[positions[active_streams][window_ids] + offsets], offsets == 0
            )
            window_ids = window_ids[token_starts]
            token_ends = offsets[token_starts] + self._lengths[tokens]
            is_final = (n_remaining[window_ids] <= self.window) | (
                token_ends <= self.window - self.lookahead
            )
            np.add.at(
                positions,
                active_streams[window_ids[is_final]],
                self._lengths[tokens[is_final]],
            )
            yield np.array([active_streams[window_ids[is_final]], tokens[is_final]])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if the pair has no merge."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge(
        self, symbols: np.ndarray, is_window_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated windows, returning the tokens and the index of each token's first symbol.

        Each pass applies the lowest-ranked merge in every window. `ranks[i]` refers to tokens `i - 1` and `i`.
        """
        no_merge_rank = np.iinfo(np.uint32).max
        token_at = symbols.astype(np.int32)
        token_starts = np.arange(len(symbols))
        ranks = np.where(
            is_window_start, no_merge_rank, self._ranks(np.roll(symbols, 1), symbols)
        )
        while len(token_starts):
            window_starts = np.flatnonzero(is_window_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, window_starts),
                np.diff(window_starts, append=len(token_starts)),
            )
            is_active = min_ranks != no_merge_rank
            right_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # When merges overlap, as in a run of one letter, apply every other merge starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(right_idx, prepend=-1) > 1, right_idx, 0)
            )
            right_idx = right_idx[(right_idx - run_starts) % 2 == 0]
            token_at[token_starts[right_idx - 1]], token_at[token_starts[right_idx]] = (
                self._merged[ranks[right_idx]],
                -1,
            )

            stale = np.zeros(len(token_starts) + 1, bool)
            stale[right_idx - 1] = stale[right_idx + 1] = True
            is_active[right_idx] = False
            active_idx = np.flatnonzero(is_active)
            token_starts = token_starts[active_idx]
            ranks = ranks[active_idx]
            is_window_start = is_window_start[active_idx]
            stale = np.flatnonzero(stale[active_idx] & ~is_window_start)
            ranks[stale] = self._ranks(
                token_at[token_starts[stale - 1]], token_at[token_starts[stale]]
            )
        token_starts = np.flatnonzero(token_at >= 0)
        return token_at[token_starts], token_starts


class IncrementalTextDecoder:
    """Decodes UTF-8 incrementally, buffering at most three bytes of an incomplete character."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, replacing invalid byte sequences with U+FFFD."""
        data = self._unfinished + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
