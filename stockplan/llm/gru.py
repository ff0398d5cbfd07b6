"""A gated recurrent language model with a class-factored softmax, in NumPy.

A token is a pair (class, place in the class) and its probability is that of its class times that
of its place given the class. Classes of frequent words learn both from the state; in the other
classes the place's probability is known from counts and is not part of this model.
"""

from __future__ import annotations

import numpy as np

STATE = 32
WINDOW = 32
# Parallel streams in training, and the tokens in each before there are more.
LEAST_STREAMS, MOST_STREAMS, STREAM_TOKENS = 32, 128, 18_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sigmoid_in_place(x: np.ndarray) -> None:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def _softmax_errors(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, float]:
    """Turn rows of scores into probabilities less 1 at the chosen places; also the summed loss of these."""
    rows, ones = np.arange(len(x)), np.ones(x.shape[1], x.dtype)
    x -= x.max(axis=1, keepdims=True)
    right = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ ones
    x /= total[:, None]
    x[rows, chosen] -= 1
    return x, float(np.log(total).sum() - right.sum())


def _chosen_logs(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probabilities of the chosen places in rows of scores, which are used up."""
    x -= x.max(axis=1, keepdims=True)
    right = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    return right - np.log(x @ np.ones(x.shape[1], x.dtype))


class RecurrentModel:
    """Weights for ``inputs`` tokens, ``len(class_share)`` classes, the first of them with places.

    ``place_share`` holds the share of each place in each class that has places; these and the
    class shares are where training starts.
    """

    def __init__(self, inputs: int, class_share: np.ndarray, place_share: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        placed, places = place_share.shape
        new = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "input": new(inputs, 3 * STATE), "state": new(STATE, 3 * STATE),
            "class": new(STATE, len(class_share)) * 0, "class_bias": np.log(class_share + 1e-9).astype(np.float32),
            "place": new(placed, STATE, places) * 0, "place_bias": np.log(place_share + 1e-9).astype(np.float32),
        }
        # Sums of squared gradients, by which training shortens its steps.
        self.moved = {k: np.full_like(v, 1e-4) for k, v in self.weights.items()}

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading a token each, and what ``back`` needs."""
        given, own = self.weights["input"][tokens], state @ self.weights["state"]
        gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
        return new + keep * (state - new), (tokens, state, keep, reset, new, own[:, 2 * STATE:])

    def log_probabilities(self, states: np.ndarray, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Natural logarithms for rows of states and the tokens that follow them."""
        w, order = self.weights, np.argsort(classes, kind="stable")
        flat, cls = states[order], classes[order]
        logs = _chosen_logs(flat @ w["class"] + w["class_bias"], cls)
        placed, _ = self._place_scores(flat, cls)
        logs[:len(placed)] += _chosen_logs(placed, places[order[:len(placed)]])
        result = np.empty_like(logs)
        result[order] = logs
        return result

    def _place_scores(self, flat: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Scores of the places for states in ascending order of their classes, and the slice of each class."""
        w = self.weights
        cuts = np.searchsorted(classes, np.arange(len(w["place"]) + 1))
        parts = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts))]
        placed = np.empty((cuts[-1], w["place"].shape[2]), flat.dtype)
        for c, part in parts:
            np.matmul(flat[part], w["place"][c], out=placed[part])
            placed[part] += w["place_bias"][c]
        return placed, parts

    def score(self, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], batch: int = 256) -> np.ndarray:
        """Log-probability of each text, given as (inputs, classes, places) of its tokens.

        Texts run side by side, longest first. The state is carried from window to window, so
        each token is judged by all that stand before it. Input 0 starts a text.
        """
        totals = np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i][0]))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            lengths = np.array([len(texts[i][0]) for i in some])
            state = np.zeros((len(some), STATE), np.float32)
            last = np.zeros(len(some), np.int64)
            for start in range(0, int(lengths[0]), WINDOW):
                live = int(np.searchsorted(-lengths, -start))
                padded = np.zeros((3, WINDOW, live), np.int64)
                for column, i in enumerate(some[:live]):
                    for row in range(3):
                        piece = texts[i][row][start:start + WINDOW]
                        padded[row, :len(piece), column] = piece
                states, owners = [], []
                for t in range(min(WINDOW, int(lengths[0]) - start)):
                    live = int(np.searchsorted(-lengths, -(start + t)))
                    state, _ = self.step(last[:live], state[:live])
                    last = padded[0, t]
                    states.append(state)
                    owners.append(live)
                classes = np.concatenate([padded[1, t, :n] for t, n in enumerate(owners)])
                places = np.concatenate([padded[2, t, :n] for t, n in enumerate(owners)])
                found = self.log_probabilities(np.concatenate(states), classes, places)
                sums = np.bincount(np.concatenate([np.arange(n) for n in owners]), found, minlength=len(some))
                totals[some] += sums
        return totals

    def _read(self, inputs: np.ndarray, state: np.ndarray) -> dict[str, np.ndarray]:
        """All states of one window (time, text) with the gates that led to them."""
        w, (steps, live) = self.weights, inputs.shape
        given = w["input"][inputs]
        states = np.empty((steps + 1, live, STATE), given.dtype)
        gates, own = np.empty((steps, live, 2 * STATE), given.dtype), np.empty((steps, live, 3 * STATE), given.dtype)
        new = np.empty((steps, live, STATE), given.dtype)
        states[0] = state
        for t in range(steps):
            np.matmul(states[t], w["state"], out=own[t])
            np.add(given[t, :, :2 * STATE], own[t, :, :2 * STATE], out=gates[t])
            _sigmoid_in_place(gates[t])
            np.multiply(gates[t, :, STATE:], own[t, :, 2 * STATE:], out=new[t])
            new[t] += given[t, :, 2 * STATE:]
            np.tanh(new[t], out=new[t])
            np.subtract(states[t], new[t], out=states[t + 1])
            states[t + 1] *= gates[t, :, :STATE]
            states[t + 1] += new[t]
        return {"states": states, "keep": gates[:, :, :STATE], "reset": gates[:, :, STATE:], "new": new,
                "own": own[:, :, 2 * STATE:]}

    def gradients(self, inputs: np.ndarray, classes: np.ndarray, places: np.ndarray,
                  state: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Loss per token of one window (time, text), its gradients, and the state it ends with.

        The gradient stops at the window's start (truncated backpropagation through time).
        """
        w, (steps, live), n = self.weights, inputs.shape, inputs.size
        seen = self._read(inputs, state)
        # Tokens in the order of their classes, so that each class has a slice of every array.
        cls = classes.ravel()
        order = np.argsort(cls, kind="stable")
        flat, cls = seen["states"][1:].reshape(n, STATE)[order], cls[order]
        error, loss = _softmax_errors(flat @ w["class"] + w["class_bias"], cls)
        grads = {"class": flat.T @ error, "class_bias": np.ones(n, error.dtype) @ error,
                 "place": np.zeros_like(w["place"]), "place_bias": np.zeros_like(w["place_bias"])}
        back = error @ w["class"].T
        placed, parts = self._place_scores(flat, cls)
        error, more = _softmax_errors(placed, places.ravel()[order[:len(placed)]])
        for c, part in parts:
            grads["place"][c], grads["place_bias"][c] = flat[part].T @ error[part], error[part].sum(axis=0)
            back[part] += error[part] @ w["place"][c].T
        unsorted = np.empty_like(back)
        unsorted[order] = back
        back = unsorted.reshape(steps, live, STATE)

        # What a change of the state after a step means for its gates, but for that change itself.
        keep, reset, new, own, before = seen["keep"], seen["reset"], seen["new"], seen["own"], seen["states"][:-1]
        to_new = (1 - keep) * (1 - new * new)
        to_keep, to_reset = (before - new) * keep * (1 - keep), own * reset * (1 - reset)
        given = np.empty((steps, live, 3 * STATE), back.dtype)
        own_error, later, turned = np.empty_like(given), np.zeros_like(back[0]), np.ascontiguousarray(w["state"].T)
        for t in range(steps - 1, -1, -1):
            later += back[t]
            d_new = np.multiply(later, to_new[t], out=given[t, :, 2 * STATE:])
            np.multiply(later, to_keep[t], out=own_error[t, :, :STATE])
            np.multiply(d_new, to_reset[t], out=own_error[t, :, STATE:2 * STATE])
            np.multiply(d_new, reset[t], out=own_error[t, :, 2 * STATE:])
            later *= keep[t]
            later += own_error[t] @ turned
        given[:, :, :2 * STATE] = own_error[:, :, :2 * STATE]
        grads["state"] = before.reshape(n, STATE).T @ own_error.reshape(n, 3 * STATE)
        # Rows of equal tokens are brought together and summed at once.
        read = inputs.ravel()
        order = np.argsort(read, kind="stable")
        firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
        grads["input"] = np.zeros_like(w["input"])
        grads["input"][read[order][firsts]] = np.add.reduceat(given.reshape(n, 3 * STATE)[order], firsts)
        return (loss + more) / n, {k: g / n for k, g in grads.items()}, seen["states"][-1]

    def train(self, inputs: np.ndarray, classes: np.ndarray, places: np.ndarray, streams: int | None = None,
              rate: float = 0.05) -> list[float]:
        """Learn once from every token of a long sequence, cut into parallel streams; returns the losses.

        By default there are more streams the longer the sequence is, as wide steps cost less a token.
        """
        streams = streams or min(max(len(inputs) // STREAM_TOKENS, LEAST_STREAMS), MOST_STREAMS)
        length, longer = divmod(len(inputs), streams)  # the first streams have a token more
        starts = np.arange(streams) * length + np.minimum(np.arange(streams), longer)
        state, losses = np.zeros((streams, STATE), np.float32), []
        windows = [(at, min(at + WINDOW, length), streams) for at in range(0, length, WINDOW)]
        for first, end, live in windows + [(length, length + 1, longer)] * (longer > 0):
            at = np.arange(first, end)[:, None] + starts[:live]
            read = np.where(at > starts[:live], inputs[at - 1], 0).astype(np.int64)
            loss, grads, state = self.gradients(read, classes[at].astype(np.int64), places[at].astype(np.int64), state[:live])
            losses.append(float(loss))
            used = np.flatnonzero(np.bincount(read.ravel()))  # other inputs do not move
            for name, gradient in grads.items():
                rows = used if name == "input" else slice(None)
                self.moved[name][rows] += gradient[rows] ** 2
                self.weights[name][rows] -= np.float32(rate) * gradient[rows] / np.sqrt(self.moved[name][rows])
        return losses

    def learned(self) -> np.ndarray:
        """All that training changes, as one row of numbers; its length does not depend on the texts."""
        return np.concatenate([v.ravel() for held in (self.weights, self.moved) for v in held.values()])

    def resume(self, learned: np.ndarray) -> None:
        """Go on from what ``learned`` returned, or from an average of such rows."""
        at = 0
        for held in (self.weights, self.moved):
            for name, value in held.items():
                held[name] = learned[at:at + value.size].reshape(value.shape).astype(np.float32)
                at += value.size
