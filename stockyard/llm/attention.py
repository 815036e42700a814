"""Forward and backward passes of a single-block causal transformer over batches of windows.

Inputs are the sum of token and position embeddings. Causal self-attention with a residual
connection is followed by layer normalisation and a feed-forward layer with a second residual
connection. With a single head, the key and output projections are absorbed into the query and
value matrices.

The output layer is a hierarchical softmax (Morin and Bengio, 2005): the network predicts the next
token's class, then each branch on the path to the token in that class's binary tree. Token counts
only determine the tree structure and biases, so every token's probability depends on its context.

Activations have shape (width, position, window). The model is narrow and a batch has many windows,
so this layout gives NumPy long contiguous arrays, and masked future positions are never computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Logits are clipped to this magnitude so that their exponentials neither underflow nor overflow.
_MAX_LOGIT = 30.0
_MIN_VARIANCE = 1e-2


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Sliding windows of ``window`` tokens advance by ``stride`` and predict only the new tokens.
    Each token id has its own embedding unless ``embeddings`` caps the table size, in which case
    the excess ids share embeddings with rare tokens. ``inner`` is the feed-forward dimension. The
    defaults are deliberately small to keep an epoch over a full corpus affordable.
    """

    window: int = 16
    stride: int = 12
    width: int = 8
    classes: int = 16
    embeddings: int | None = None
    batch_windows: int = 512
    inner: int = 16

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must lie between 1 and the window's length.")


class Windows(NamedTuple):
    """A batch of windows: source row indices, token ids (plus the final target) and loss mask."""

    rows: np.ndarray
    ids: np.ndarray
    scored: np.ndarray


class _Layers(NamedTuple):
    tokens: np.ndarray
    forks: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    latest: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    scale: np.ndarray
    normed: np.ndarray
    inner: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    targets: np.ndarray


class _TreePaths(NamedTuple):
    """Tree paths to the target tokens; ``chances`` holds the probability of each branch taken.

    Branches are stored level by level. Each level covers a prefix of the predictions in
    ``deepest_first``, whose length is given by ``per_level``.
    """

    deepest_first: np.ndarray
    per_level: list[int]
    forks: np.ndarray
    sides: np.ndarray
    vectors: np.ndarray
    contexts: np.ndarray
    chances: np.ndarray

    def per_prediction(self, reduce_op: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-branch values along each prediction's path."""
        shape = len(self.deepest_first), *values.shape[1:]
        reduced = np.full(shape, reduce_op.identity, values.dtype)
        start = 0
        for count in self.per_level:
            acc = reduced[:count]
            reduce_op(acc, values[start : (start := start + count)], out=acc)
        inverse_order = np.empty_like(self.deepest_first)
        inverse_order[self.deepest_first] = np.arange(len(inverse_order))
        return reduced.take(inverse_order, axis=0)


class _SoftmaxTrees:
    """One binary tree per token class, in which each node roughly halves the probability mass."""

    def __init__(self, order: np.ndarray, mass: np.ndarray, token_classes: np.ndarray):
        cum_mass = np.r_[0, np.cumsum(mass[order])]
        classes = token_classes[order]
        low, high = (
            np.searchsorted(classes, classes, side) for side in ("left", "right")
        )
        positions = np.arange(len(order))
        branches = [np.empty((3, 0), np.intp)]
        self.bias = np.zeros(len(order), np.float32)
        while (active := high - low > 1).any():
            positions = positions[active]
            low = low[active]
            high = high[active]
            # A node is identified by the index at which its upper half starts.
            node = np.searchsorted(cum_mass, (cum_mass[low] + cum_mass[high]) / 2).clip(
                low + 1, high - 1
            )
            self.bias[node] = np.log(
                (cum_mass[high] - cum_mass[node]) / (cum_mass[node] - cum_mass[low])
            )
            is_upper = positions >= node
            branches.append([order[positions], node, 2 * is_upper - 1])
            low = np.where(is_upper, node, low)
            high = np.where(is_upper, high, node)
        ids, nodes, signs = np.hstack(branches)
        id_order = np.argsort(ids, kind="stable")
        # A branch is encoded as its node index, negated if it leads to the lower half.
        self.turns = (nodes * signs)[id_order].astype(np.int32)
        self.depths = np.bincount(ids, minlength=len(order)).astype(np.int16)
        self.firsts = np.cumsum(self.depths) - self.depths


class AttentionModel:
    """Transformer with all parameters in the flat ``weights`` array. The last id is end-of-text."""

    def __init__(
        self,
        shape: Architecture,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        seed: int,
    ):
        self.shape, self.end_id = shape, len(counts) - 1
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        num_embeddings = shape.embeddings or len(counts)
        shared_ids = num_embeddings - 1 - ranks % (num_embeddings // 2)
        self._embedding_of = np.where(ranks < num_embeddings, ranks, shared_ids)

        # Classes have roughly equal mass and separate word-initial from continuation tokens.
        mass = counts + (np.count_nonzero(counts) + 1) / len(counts)
        order = np.lexsort((ranks, is_word_start))
        self._class_of = np.empty(len(counts), np.intp)
        self._class_of[order] = (
            (np.cumsum(mass[order]) - mass[order]) / mass.sum() * shape.classes
        )
        class_mass = np.bincount(self._class_of, mass, shape.classes)
        self._trees = _SoftmaxTrees(order, mass, self._class_of)
        self._prior = (class_mass / mass.sum()).astype(np.float32)[:, None]

        block_rows = [shape.width, shape.width, shape.inner, shape.inner]
        self._rows = np.cumsum(
            [num_embeddings, len(counts), shape.window, *block_rows]
        ).tolist()
        num_params = (self._rows[-1] + shape.classes) * shape.width
        self.weights = (
            np.random.default_rng(seed).normal(0, 0.2, num_params).astype(np.float32)
        )
        layers = self._layers(self.weights)
        layers.output[:] = layers.forks[:] = 0

    def windows(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        shuffle_rng: np.random.Generator | None = None,
    ) -> Iterator[Windows]:
        """Yield batches of overlapping windows that score each token of each text exactly once."""
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        overlap = window - stride + 1
        # Pad each text with end-of-text tokens so its context never includes a neighbouring text.
        pad_positions = np.r_[
            np.repeat(offsets[:-1], overlap), np.full(stride, len(ids))
        ]
        padded = np.insert(ids, pad_positions, self.end_id)
        views = np.lib.stride_tricks.sliding_window_view(padded, window + 1)

        counts = -(-lengths // stride)
        rows = np.repeat(np.arange(len(lengths)), counts)
        consumed = (np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]) * stride
        starts = offsets[rows] + rows * overlap + consumed
        remaining = lengths[rows] - consumed
        order = (
            shuffle_rng.permutation(len(rows)) if shuffle_rng else np.arange(len(rows))
        )
        for batch_start in range(0, len(order), self.shape.batch_windows):
            indices = order[batch_start : batch_start + self.shape.batch_windows]
            loss_mask = np.arange(stride) < remaining[indices, None]
            yield Windows(
                rows[indices], views[starts[indices]].astype(np.intp), loss_mask
            )

    def log_probabilities(self, batch: Windows) -> np.ndarray:
        """Return the natural log probability of each target token, or 0 where it is masked."""
        state = self._forward(batch)
        paths = self._turns(batch, state.hidden)
        class_probs = state.odds.take(state.targets) / state.odds.sum(axis=0)
        path_probs = paths.per_prediction(np.multiply, paths.chances.astype(np.float64))
        log_probs = np.log(class_probs * path_probs + np.finfo(np.float64).tiny)
        return log_probs.reshape(self.shape.stride, -1).T * batch.scored

    def gradient(self, batch: Windows) -> np.ndarray:
        """Return the gradient of the batch's negative log-likelihood w.r.t. ``weights``."""
        rows, grads = self._slopes(batch)
        gradient = np.zeros_like(self.weights)
        gradient.reshape(-1, self.shape.width)[rows] = grads
        return gradient

    def learn(self, batch: Windows, sum_squares: np.ndarray, lr: float) -> None:
        """Apply one sparse AdaGrad step, accumulating squared gradients in ``sum_squares``."""
        rows, grads = self._slopes(batch)
        weights, sum_squares = (
            flat.reshape(-1, self.shape.width) for flat in (self.weights, sum_squares)
        )
        sum_squares[rows] = accumulated = sum_squares.take(rows, axis=0) + grads * grads
        weights[rows] = weights.take(rows, axis=0) - lr * grads / np.sqrt(accumulated)

    def _slopes(self, batch: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate and return the indices and gradients of the weight rows the batch uses."""
        layers = self._layers(self.weights)
        state = self._forward(batch)
        width = self.shape.width
        query_shape = state.queries.shape
        grads = _Layers(None, None, *map(np.empty_like, layers[2:]))

        d_logits = state.odds
        totals = state.odds.sum(axis=0)
        d_logits.ravel()[state.targets] -= totals
        d_logits *= batch.scored.T.ravel() / totals
        grads.output[:] = d_logits @ state.hidden.T
        d_hidden = layers.output.T @ d_logits

        paths = self._turns(batch, state.hidden)
        d_branches = np.repeat((paths.chances - 1) * paths.sides, width).reshape(
            -1, width
        )
        nodes, d_nodes = _sum_by_key(paths.forks, paths.contexts * d_branches)
        d_branches *= paths.vectors
        d_hidden += paths.per_prediction(np.add, d_branches).T

        grads.contract[:] = state.inner @ d_hidden.T
        d_inner = layers.contract @ d_hidden
        d_inner *= state.inner > 0
        grads.expand[:] = d_inner @ state.normed.T
        d_hidden += layers.expand.T @ d_inner
        projection = np.einsum("wn,wn->n", d_hidden, state.normed) / width
        d_hidden -= d_hidden.sum(axis=0) / width
        d_hidden -= state.normed * projection
        d_hidden *= state.scale
        grads.value[:] = state.attended @ d_hidden.T

        d_attended = layers.value @ d_hidden
        expected_grad = np.einsum("wn,wn->n", d_attended, state.attended).reshape(
            query_shape[1:]
        )
        d_attended = d_attended.reshape(query_shape)
        d_queries = np.empty_like(state.queries)
        d_scores = np.empty_like(state.attention)
        d_inputs = np.empty_like(state.inputs)
        for pos, context_len in self._visible():
            context = state.inputs[:, :context_len]
            d_pos_scores = d_scores[pos, :context_len]
            np.einsum("wb,wkb->kb", d_attended[:, pos], context, out=d_pos_scores)
            d_pos_scores -= expected_grad[pos]
            d_pos_scores *= state.attention[pos, :context_len]
            np.einsum("kb,wkb->wb", d_pos_scores, context, out=d_queries[:, pos])
        for pos in range(self.shape.window):
            unmasked = slice(max(0, pos - self.shape.window + self.shape.stride), None)
            d_value = np.einsum(
                "qb,wqb->wb", state.attention[unmasked, pos], d_attended[:, unmasked]
            )
            d_key = np.einsum(
                "qb,wqb->wb", d_scores[unmasked, pos], state.queries[:, unmasked]
            )
            np.add(d_value, d_key, out=d_inputs[:, pos])
        d_queries = d_queries.reshape(width, -1)
        grads.query[:] = state.latest @ d_queries.T

        d_hidden += layers.query @ d_queries
        d_inputs[:, -self.shape.stride :] += d_hidden.reshape(query_shape)
        grads.positions[:] = d_inputs.sum(axis=2).T
        embedding_ids = self._embedding_of.take(batch.ids.T[:-1]).ravel()
        token_rows, d_tokens = _sum_by_key(embedding_ids, d_inputs.reshape(width, -1).T)
        dense_rows = np.arange(self._rows[1], len(self.weights) // self.shape.width)
        rows = np.r_[token_rows, self._rows[0] + nodes, dense_rows]
        return rows, np.vstack([d_tokens, d_nodes, *grads[2:]])

    def _layers(self, flat: np.ndarray) -> _Layers:
        rows = flat.reshape(-1, self.shape.width)
        return _Layers(
            *[rows[start:end] for start, end in pairwise([0, *self._rows, None])]
        )

    def _visible(self) -> Iterator[tuple[int, int]]:
        """Return the index and causal context length of each prediction in a window."""
        return enumerate(
            range(self.shape.window - self.shape.stride + 1, self.shape.window + 1)
        )

    def _forward(self, batch: Windows) -> _Activations:
        layers = self._layers(self.weights)
        stride = self.shape.stride
        width = self.shape.width
        embeddings = layers.tokens.take(
            self._embedding_of.take(batch.ids.T[:-1]), axis=0
        )
        inputs = np.ascontiguousarray(embeddings.transpose(2, 0, 1))
        inputs += layers.positions.T[:, :, None]
        query_inputs = inputs[:, -stride:].reshape(width, -1)
        queries = (layers.query.T @ query_inputs).reshape(width, stride, -1)

        scores = np.empty(
            (sum(context_len for _, context_len in self._visible()), len(batch.ids)),
            inputs.dtype,
        )
        scores_by_pos, start = [], 0
        for pos, context_len in self._visible():
            scores_by_pos.append(scores[start : (start := start + context_len)])
            np.einsum(
                "wb,wkb->kb",
                queries[:, pos],
                inputs[:, :context_len],
                out=scores_by_pos[pos],
            )
        _fast_exp(scores)
        attention = np.empty((stride, *inputs.shape[1:]), inputs.dtype)
        attended = np.empty_like(queries)
        for (pos, context_len), exp_scores in zip(self._visible(), scores_by_pos):
            probs = np.divide(
                exp_scores, np.add.reduce(exp_scores), out=attention[pos, :context_len]
            )
            np.einsum(
                "kb,wkb->wb", probs, inputs[:, :context_len], out=attended[:, pos]
            )
        attended = attended.reshape(width, -1)

        normed = layers.value.T @ attended
        normed += query_inputs
        normed -= normed.sum(axis=0) / width
        scale = 1 / np.sqrt(
            np.einsum("wn,wn->n", normed, normed) / width + _MIN_VARIANCE
        )
        normed *= scale
        inner = layers.expand @ normed
        np.maximum(inner, np.zeros_like(scale), out=inner)
        hidden = layers.contract.T @ inner
        hidden += normed

        class_scores = _fast_exp(layers.output @ hidden)
        class_scores *= self._prior
        classes = self._class_of.take(batch.ids.T[-stride:]).ravel()
        targets = classes * len(classes) + np.arange(len(classes))
        attention_state = inputs, query_inputs, queries, attention, attended
        return _Activations(
            *attention_state, scale, normed, inner, hidden, class_scores, targets
        )

    def _turns(self, batch: Windows, hidden: np.ndarray) -> _TreePaths:
        trees = self._trees
        ids = batch.ids.T[-self.shape.stride :].ravel()
        depths = trees.depths.take(ids) * batch.scored.T.ravel()
        depth_order = np.argsort(-depths, kind="stable")
        level_sizes = (len(ids) - np.cumsum(np.bincount(depths))).tolist()
        offsets = trees.firsts.take(ids.take(depth_order))
        branches = np.concatenate(
            [
                trees.turns[level:].take(offsets[:count])
                for level, count in enumerate(level_sizes)
            ]
        )
        nodes = np.abs(branches).astype(np.intp)
        signs = branches.astype(hidden.dtype).clip(-1, 1)
        vectors = self._layers(self.weights).forks.take(nodes, axis=0)
        sorted_hidden = hidden.T.take(depth_order, axis=0)
        contexts = np.concatenate([sorted_hidden[:count] for count in level_sizes])
        logits = np.einsum("nw,nw->n", vectors, contexts)
        logits += trees.bias.take(nodes)
        branch_probs = 1 / (1 + _fast_exp(logits * -signs))
        return _TreePaths(
            depth_order, level_sizes, nodes, signs, vectors, contexts, branch_probs
        )


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by key and return the distinct keys and their sums."""
    present = np.zeros(keys.max(initial=0) + 1, bool)
    present[keys] = True
    distinct = np.flatnonzero(present)
    group_ids = np.empty(len(present), np.intp)
    group_ids[distinct] = np.arange(len(distinct))
    group_ids = group_ids.take(keys)
    sums = np.zeros((len(distinct), rows.shape[1]), rows.dtype)
    # View column pairs as complex numbers to sum two columns per np.add.at call.
    dtype = rows.dtype if rows.shape[1] % 2 else np.result_type(rows, np.complex64)
    for column, values in zip(
        sums.view(dtype).T, np.ascontiguousarray(rows).view(dtype).T
    ):
        np.add.at(column, group_ids, values)
    return distinct, sums


def _fast_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp(logits)`` in place, to about five significant digits.

    Where NumPy has no vectorised ``exp``, as on ARM, plain arithmetic is over twice as fast. This
    is the (3, 3) Pade approximant of exp(x / 64), squared six times. Like exp, it satisfies
    f(-x) = 1 / f(x), so a node's two branch probabilities still sum to 1.
    """
    x = logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    even = np.square(x)
    odd = even * (1 / 768)
    odd += 320
    odd *= x
    even += 40_960
    np.add(even, odd, out=x)
    even -= odd
    x /= even
    for _ in range(6):
        np.square(x, out=x)
    return x
