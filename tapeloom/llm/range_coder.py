"""An adaptive context-mixing range coder for one block of symbols.

A symbol's probability is a weighted sum of three predictions: its frequency so far (order 0), and whether it is the
predicted successor of the previous symbol (order 1) and of the previous two (order 2). Mixing weights are learned for
each pair of successor confidence levels. The model is not stored with the encoded words: the decoder rebuilds it while
decoding, using integer arithmetic so that results are bit-identical on every machine.

The block is split into *lanes* that advance in lockstep. Each lane has its own range coder and all share one model, so
a step takes a few vectorized operations regardless of the number of lanes.
"""

import numpy as np

_LANE_SYMBOLS, _MOST_LANES = 256, 2**14
_WEIGHT_BITS = 8
_ORDER2_SLOTS = 2**17
_REFRESH_STEPS = 16
_WORD_BITS = 32
_WORD_MASK = 2**32 - 1
_LEAST_RANGE = 2**31
MAX_ALPHABET = 2**20

# A successor table entry is packed as 4 * symbol + confidence, with a confidence from 0 to 3.
_CONFIDENCES = 4


def lane_count(num_symbols: int) -> int:
    """Return the number of lanes for a block of ``num_symbols`` symbols."""
    return min(max(num_symbols // _LANE_SYMBOLS, 1), _MOST_LANES)


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols in ``[0, alphabet_size)``. Return the 32-bit words in lane order and the word count per lane."""
    num_lanes = lane_count(len(symbols))
    steps = (
        np.pad(symbols.astype(np.int32), (0, -len(symbols) % num_lanes))
        .reshape(num_lanes, -1)
        .T.copy()
    )
    model = _ContextModel(alphabet_size, steps)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 2**_WORD_BITS, np.int64)
    sums = np.empty((len(steps) + 1, num_lanes), np.int64)
    emit_mask = np.ones((len(steps) + 1, num_lanes), bool)
    for step, step_symbols in enumerate(steps):
        start, size = model.interval(step_symbols)
        width >>= model.total_bits
        np.add(low, width * start, out=sums[step])
        width *= size
        # Renormalize lanes whose range is too small: emit the accumulated low value and shift the range by one word.
        needs_renorm = np.less(width, _LEAST_RANGE, out=emit_mask[step])
        low = sums[step] * ~needs_renorm
        width <<= needs_renorm * np.uint8(_WORD_BITS)
        model.learn(step_symbols)
    sums[-1] = low
    return _propagate_carries(sums.T[emit_mask.T]), emit_mask.sum(axis=0)


def decode(
    words: np.ndarray, words_per_lane: np.ndarray, num_symbols: int, alphabet_size: int
) -> np.ndarray:
    """Decode ``num_symbols`` symbols from the output of ``encode``."""
    num_lanes = len(words_per_lane)
    steps = np.empty((-(-num_symbols // num_lanes), num_lanes), np.int32)
    model = _ContextModel(alphabet_size, steps)
    offsets = np.cumsum(words_per_lane, dtype=np.int64) - words_per_lane
    code = words[offsets].astype(np.int64)
    width = np.full(num_lanes, 2**_WORD_BITS, np.int64)
    for step_symbols in steps:
        width >>= model.total_bits
        step_symbols[:] = model.symbol_at((code // width).astype(np.int32))
        start, size = model.interval(step_symbols)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _LEAST_RANGE)
        offsets[renorm_lanes] = next_offsets = offsets[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[next_offsets]
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_symbols)
    return steps.T.ravel()[:num_symbols]


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the preceding word. A lane's first word cannot overflow."""
    while (carries := sums[1:] >> _WORD_BITS).any():
        sums &= _WORD_MASK
        sums[:-1] += carries
    return sums.astype("<u4")


class _ContextModel:
    """Models each lane's next-symbol distribution as integer intervals out of a total of ``2 ** total_bits``.

    A symbol's interval starts with the weights of the successor predictions that match it, followed by its order-0
    frequency. ``history`` has one row of symbols per step; only rows already passed to ``learn`` are read.
    """

    def __init__(self, alphabet_size: int, history: np.ndarray) -> None:
        if alphabet_size > MAX_ALPHABET:
            raise ValueError(
                f"a block may hold at most {MAX_ALPHABET} different symbols"
            )
        self._slot_bits = max(16, alphabet_size.bit_length() + 1)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._history = history
        self._learned = 0
        self._counted = 0
        self._counts = np.ones(alphabet_size, np.int64)
        self._order1 = np.zeros(alphabet_size, np.int32)
        self._order2 = np.zeros(_ORDER2_SLOTS, np.int32)
        self._credit = (
            np.repeat([[4], [1], [1]], _CONFIDENCES**2, axis=1) << _WEIGHT_BITS
        )
        self._refresh()
        self._slot1 = np.zeros(history.shape[1], np.intp)
        self._predict(self._slot1)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol."""
        (pred1, pred2), (weight0, weight1, weight2), indices = (
            self._guesses,
            self._weights,
            symbols.astype(np.intp),
        )
        start = (
            weight0 * self._starts.take(indices)
            + weight1 * (pred1 < symbols)
            + weight2 * (pred2 < symbols)
        )
        self._shares = (
            weight0 * self._sizes.take(indices),
            weight1 * (pred1 == symbols),
            weight2 * (pred2 == symbols),
        )
        return start, self._shares[0] + self._shares[1] + self._shares[2]

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given points."""
        (pred1, pred2), (weight0, weight1, weight2) = self._guesses, self._weights
        offset1 = (
            points - weight0 * self._starts.take(pred1) - weight2 * (pred2 < pred1)
        )
        offset2 = (
            points - weight0 * self._starts.take(pred2) - weight1 * (pred1 <= pred2)
        )
        order0 = (
            points
            - np.minimum(offset1 * (offset1 > 0), weight1)
            - np.minimum(offset2 * (offset2 > 0), weight2)
        )
        if self._symbol_of_slot is None:
            self._symbol_of_slot = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._symbol_of_slot.take(order0 // weight0)

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols whose intervals were just coded, and predict the next ones."""
        tables = zip(
            (self._order1, self._order2),
            (self._slot1, self._slot2),
            self._guesses,
            self._confidences,
        )
        for table, slots, pred, confidence in tables:
            # A hit raises the confidence and a miss lowers it. A miss at zero confidence replaces the prediction.
            is_hit = pred == symbols
            is_replaced = ~is_hit & (confidence == 0)
            delta = (is_hit & (confidence < _CONFIDENCES - 1)).view(np.int8) - (
                ~is_hit ^ is_replaced
            ).view(np.int8)
            table.put(
                slots,
                (pred + (symbols - pred) * is_replaced) * _CONFIDENCES
                + (confidence + delta),
            )
        self._learned += 1
        if self._learned - self._counted >= min(self._counted, _REFRESH_STEPS):
            self._reward_predictions()
            self._refresh()
        self._predict(symbols.astype(np.intp))

    def _predict(self, prev_symbols: np.ndarray) -> None:
        self._slot1, self._slot2 = prev_symbols, (
            self._slot1 * 40503 + prev_symbols
        ) & (_ORDER2_SLOTS - 1)
        entries = self._order1.take(self._slot1), self._order2.take(self._slot2)
        self._guesses = [entry >> 2 for entry in entries]
        self._confidences = [
            entry.astype(np.int8) & _CONFIDENCES - 1 for entry in entries
        ]
        self._state = (
            self._confidences[0] * _CONFIDENCES + self._confidences[1]
        ).astype(np.intp)
        weight1, weight2 = (
            weights.take(self._state) for weights in self._successor_weights
        )
        self._weights = (
            2**_WEIGHT_BITS - (weight1 + weight2 >> self._slot_bits),
            weight1,
            weight2,
        )

    def _reward_predictions(self) -> None:
        """Decay each order's credit, then add its relative contribution to the latest symbols' probabilities."""
        contributions = np.array(self._shares, np.int64)
        self._credit -= self._credit >> 2
        for credit, increments in zip(
            self._credit, (contributions << _WEIGHT_BITS) // contributions.sum(axis=0)
        ):
            np.add.at(credit, self._state, increments)

    def _refresh(self) -> None:
        """Rebuild order-0 intervals from counts and mixing weights from credit. No symbol gets zero probability."""
        self._counts += np.bincount(
            self._history[self._counted : self._learned].ravel(),
            minlength=len(self._counts),
        )
        self._counted = self._learned
        free_slots = 2**self._slot_bits - len(self._counts)
        self._sizes = (1 + self._counts * free_slots // self._counts.sum()).astype(
            np.int32
        )
        self._starts, self._symbol_of_slot = (
            np.cumsum(self._sizes, dtype=np.int32) - self._sizes,
            None,
        )
        weights = 1 + self._credit[1:] * (2**_WEIGHT_BITS - 3) // self._credit.sum(
            axis=0
        )
        self._successor_weights = (weights << self._slot_bits).astype(np.int32)
