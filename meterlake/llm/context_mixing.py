"""Online logistic mixing of bit predictions (Mahoney, "Adaptive weighing of context models").

For each bit, a gate selects a weight set based on the bit position and whether the byte starts a
word. The weighted sum of the predictors' logits gives a probability, which an adaptive probability
map then refines. The weights and map are updated from each text's own errors after every block.

Every text starts from the same state, so its coding cost is independent of other rows, partitioning
and task retries. Texts are processed in lockstep batches so that each step is vectorized.
"""

import numpy as np
import pyarrow as pa

from meterlake.llm.batches import lengths_to_offsets
from meterlake.llm.bit_predictors import (
    BLOCK_SIZE,
    HISTORY_BYTES,
    LOGIT_STEP,
    N_PREDICTORS,
    Blocks,
    compute_slots,
)

INITIAL_WEIGHTS = (0.1, 0.3, 0.4, 0.4)
LEARNING_RATE = 0.002
# Clip updates so that an outlier block does not make the weights overshoot.
MAX_WEIGHT_STEP = 0.1
MAP_CELLS = 16
MAX_LOGIT = 10.0
TEXTS_PER_BATCH = 32

_BIT_POSITIONS = np.arange(7, -1, -1, dtype=np.uint8)[:, None]


def total_bits(
    texts: pa.Array, path_table: np.ndarray, learning_rate: float = LEARNING_RATE
) -> np.ndarray:
    """Return the bits needed to code each text and its end marker, given a `build_path_table` result."""
    blocks = Blocks.of(texts)
    block_offsets = lengths_to_offsets(blocks.per_text)
    longest_first = np.argsort(-blocks.per_text, kind="stable")
    bits = np.zeros(len(texts))
    for start in range(0, len(texts), TEXTS_PER_BATCH):
        text_indices = longest_first[start : start + TEXTS_PER_BATCH]
        mixer = _Mixer(len(text_indices), learning_rate)
        probability_map = _AdaptiveProbabilityMap(len(text_indices), learning_rate)
        for step in range(blocks.per_text[text_indices[0]]):
            text_indices = text_indices[blocks.per_text[text_indices] > step]
            block_indices = block_offsets[text_indices] + step
            rows = blocks.rows[block_indices]
            valid_mask = blocks.filled[block_indices]
            targets = ((rows[:, None, HISTORY_BYTES:] >> _BIT_POSITIONS) & 1).astype(
                np.float32
            )
            is_word_start = rows[:, None, HISTORY_BYTES - 1 : -1] <= ord(" ")
            # Padding only follows the end of a text, so updates from it cannot affect the cost.
            probs = mixer.predict_and_learn(
                _lookup_logits(rows, path_table), is_word_start, targets
            )
            bits[text_indices] += _coding_cost(
                probability_map.refined_errors(probs, targets), valid_mask
            )
    return bits


def _coding_cost(errors: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return bits per text. Logs are slow, so probabilities are multiplied as far as floats allow."""
    bit_probs = 1 - np.abs(errors)
    four_bit_probs = bit_probs.reshape(len(errors), 4, 2, BLOCK_SIZE).prod(axis=1)
    np.copyto(four_bit_probs, 1, where=~valid_mask[:, None])
    group_probs = four_bit_probs.reshape(len(errors), 8, -1).prod(
        axis=1, dtype=np.float64
    )
    return -np.log2(group_probs).sum(axis=1)


def _lookup_logits(rows: np.ndarray, path_table: np.ndarray) -> np.ndarray:
    """Return the quantized logits, indexed by (text, bit position, predictor, byte)."""
    slots = compute_slots(rows, bucket_bits=(len(path_table) // 16).bit_length() - 1)
    # Slots are always in range; wrap mode only avoids the bounds check.
    path_logits = (
        path_table.take(slots, mode="wrap").view(np.int8).reshape(len(rows), 2, -1, 4)
    )
    logits_by_bit = np.ascontiguousarray(path_logits.swapaxes(2, 3))
    return logits_by_bit.astype(np.float32).reshape(
        len(rows), 8, N_PREDICTORS, BLOCK_SIZE
    )


class _Mixer:
    """A logistic mixer with weights indexed by (word-start flag, text, bit position, predictor).

    Weights are stored halved because sigmoid(x) = (1 + tanh(x / 2)) / 2.
    """

    def __init__(self, n_texts: int, learning_rate: float):
        self.weights = np.tile(
            np.float32(INITIAL_WEIGHTS) * LOGIT_STEP / 2, (2, n_texts, 8, 1)
        )
        self.rate = learning_rate * LOGIT_STEP**2 / 2
        self.max_step = MAX_WEIGHT_STEP * LOGIT_STEP / 2

    def predict_and_learn(
        self, inputs: np.ndarray, is_word_start: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        (mid_word_weights, word_start_weights), gate = self.weights[
            :, : len(inputs)
        ], is_word_start.astype(np.float32)
        logits = np.einsum(
            "tpk,tpkb->tpb", word_start_weights - mid_word_weights, inputs
        )
        logits *= gate
        logits += np.einsum("tpk,tpkb->tpb", mid_word_weights, inputs)
        probs = np.tanh(
            logits.clip(-MAX_LOGIT / 2, MAX_LOGIT / 2, out=logits), out=logits
        )
        probs += 1
        probs *= 0.5

        errors = targets - probs
        total_grad = np.einsum("tpb,tpkb->tpk", errors, inputs)
        errors *= gate
        word_start_grad = np.einsum("tpb,tpkb->tpk", errors, inputs)
        step = self.rate * np.array([total_grad - word_start_grad, word_start_grad])
        self.weights[:, : len(inputs)] += step.clip(-self.max_step, self.max_step)
        return probs


class _AdaptiveProbabilityMap:
    """A logit correction for each text and probability bin, learned from accumulated errors."""

    def __init__(self, n_texts: int, learning_rate: float):
        self.error_sums = np.zeros(n_texts * MAP_CELLS, np.float32)
        self.first_cells = MAP_CELLS * np.arange(n_texts)[:, None, None]
        self.rate = learning_rate

    def refined_errors(self, probs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the per-bit errors of the refined probabilities and use them to update the map."""
        cells = (probs * MAP_CELLS).astype(np.intp)
        cells += self.first_cells[: len(probs)]
        # First-order logit shift. Clipping its magnitude below 1 keeps probabilities in (0, 1).
        refined = (self.rate * self.error_sums).clip(-0.9, 0.9).take(cells, mode="wrap")
        refined *= probs
        refined *= 1 - probs
        refined += probs
        errors = np.subtract(targets, refined, out=refined)
        np.add.at(self.error_sums, cells.ravel(), errors.ravel())
        return errors
